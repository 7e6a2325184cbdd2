WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY radar_id ORDER BY ts_ms) AS headway
    FROM (
        SELECT DISTINCT plate, radar_id, ts_ms, seen
        FROM well_clocked
        WHERE plate IS NOT NULL AND radar_id IN ('A', 'B')
    )
)
SELECT
    radar_id,
    date_trunc('hour', seen) AS hour_start,
    count(*) AS headways,
    count(*) FILTER (headway < 2000) AS close_followers,
    quantile_disc(headway, 0.5) AS median_ms,
    max(headway) AS max_ms
FROM gaps
WHERE headway IS NOT NULL
GROUP BY 1, 2
