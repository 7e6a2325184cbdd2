WITH kept AS (
    SELECT delivery_no, ts_ms // 30000 * 30000 AS start_ms
    FROM delivered_messages
    WHERE radar_id = 'A'
    WINDOW earlier AS (ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (start_ms + 30000 <= max(ts_ms) OVER earlier - 60000) IS NOT TRUE
)
SELECT
    delivery_no,
    make_timestamp_ms(start_ms) AS window_start,
    sum(count(*)) OVER (PARTITION BY start_ms ORDER BY delivery_no)::BIGINT AS vehicles_at_a
FROM kept
GROUP BY delivery_no, start_ms
