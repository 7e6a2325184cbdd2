WITH marked AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY plate, radar_id ORDER BY ts_ms) > 2000, true) AS opens
    FROM detections
    WHERE plate IS NOT NULL AND ts_ms IS NOT NULL AND radar_id IN ('A', 'B')
)
SELECT plate, radar_id, min(ts_ms) AS ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS triggers
FROM (SELECT *, count_if(opens) OVER (PARTITION BY plate, radar_id ORDER BY ts_ms) AS burst FROM marked)
GROUP BY plate, radar_id, burst
