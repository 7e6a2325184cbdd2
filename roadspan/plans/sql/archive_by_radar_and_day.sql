SELECT
    radar_id,
    make_timestamp_ms(ts_ms)::DATE AS day,
    count(*) AS detections,
    count(DISTINCT plate) AS plates,
    min(ts_ms) AS min_ts_ms,
    max(ts_ms) AS max_ts_ms
FROM detections
WHERE plate IS NOT NULL AND radar_id IN ('A', 'B')
GROUP BY 1, 2
