SELECT
    'radar_events' AS topic,
    NULL::VARCHAR AS msg_key,
    to_json(struct_pack(plate, radar_id, ts_ms))::VARCHAR AS msg_value
FROM expected_detections
