WITH lags AS (
    SELECT radar_id, max(ts_ms) OVER earlier - ts_ms AS lag_ms
    FROM detections
    WHERE radar_id IN ('A', 'B') AND plate IS NOT NULL AND ts_ms <= epoch_us(received_at) // 1000 + 60000
    WINDOW earlier AS (
        PARTITION BY radar_id ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    radar_id,
    tolerance_s,
    count(*) AS detections,
    count(*) FILTER (lag_ms >= tolerance_s * 1000) AS lost,
    lost / count(*) AS lost_share
FROM (SELECT *, unnest([10, 60, 300, 900, 1800, 3600]) AS tolerance_s FROM lags)
GROUP BY 1, 2
