SELECT DISTINCT plate, radar_id, ts_ms
FROM detections
WHERE plate IS NOT NULL AND ts_ms IS NOT NULL AND radar_id IN ('A', 'B')
