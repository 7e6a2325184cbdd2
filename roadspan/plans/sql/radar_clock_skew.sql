WITH prompt AS (
    SELECT
        date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour_start,
        radar_id,
        quantile_disc(delay_ms, 0.1) AS quick_ms,
        count(*) >= 20 AND quantile_disc(delay_ms, 0.2) - quick_ms <= 1000 AND quick_ms <= 60000 AS steady
    FROM (SELECT *, epoch_us(received_at) // 1000 - ts_ms AS delay_ms FROM detections)
    WHERE radar_id IN ('A', 'B') AND abs(delay_ms) <= 172800000
    GROUP BY 1, 2
), delays AS (
    SELECT
        hour_start,
        max(quick_ms) FILTER (steady AND radar_id = 'A') AS delay_a_ms,
        max(quick_ms) FILTER (steady AND radar_id = 'B') AS delay_b_ms
    FROM prompt
    GROUP BY 1
)
SELECT
    *,
    delay_a_ms - delay_b_ms AS skew_ms,
    if(98181 + skew_ms > 0, round(3.0::DOUBLE / ((98181 + skew_ms) / 3600000.0::DOUBLE), 1), NULL) AS limit_reads_kmh
FROM delays
