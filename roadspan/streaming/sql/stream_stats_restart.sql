WITH entering AS (
    SELECT ts_ms, ts_ms // 30000 * 30000 AS start_ms, arrived < '2025-04-01 08:00:15' AS first_run
    FROM timed_messages
    WHERE radar_id = 'A'
)
SELECT
    make_timestamp_ms(start_ms) AS window_start,
    count(*) AS vehicles_at_a,
    count(*) FILTER (first_run) AS before_stop
FROM entering
WHERE first_run OR (start_ms + 30000 <= (SELECT max(ts_ms) FROM entering WHERE first_run) - 60000) IS NOT TRUE
GROUP BY 1
