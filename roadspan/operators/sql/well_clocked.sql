SELECT *, make_timestamp_ms(ts_ms) AS seen
FROM detections
WHERE abs(ts_ms - epoch_us(received_at) // 1000) <= 48 * 3600000
