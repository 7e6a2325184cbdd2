SELECT
    plate,
    radar_id,
    ts_ms,
    CASE WHEN radar_id = 'B' THEN 'no_entry' WHEN now_ms - ts_ms BETWEEN 0 AND 1799999 THEN 'in_flight'
         WHEN ts_ms > now_ms THEN 'future' ELSE 'no_exit' END AS status
FROM (SELECT *, (SELECT max(epoch_us(received_at)) // 1000 FROM detections) AS now_ms FROM unpaired)
