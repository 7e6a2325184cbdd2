SELECT plate AS msg_key, plate, ts_ms_a, ts_ms_b, avg_speed_kmh, excess_kmh, fine_eur, detected_at
FROM paired_messages
WHERE violation
