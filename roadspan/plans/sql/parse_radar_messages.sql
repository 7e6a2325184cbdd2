SELECT msg_id, plate, radar_id, ts_ms, make_timestamp_ms(ts_ms) AS event_time
FROM radar_fields
WHERE plate IS NOT NULL
