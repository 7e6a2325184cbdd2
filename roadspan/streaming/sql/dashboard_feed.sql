SELECT msg_id, topic, plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation, excess_kmh, fine_eur, detected_at
FROM result_fields WHERE topic = 'all_vehicles'
UNION ALL BY NAME
SELECT msg_id, topic, plate, ts_ms_a, ts_ms_b, avg_speed_kmh, excess_kmh, fine_eur, detected_at
FROM result_fields WHERE topic = 'violations'
UNION ALL BY NAME
SELECT msg_id, topic, window_start, window_end, vehicles_at_a
FROM result_fields WHERE topic = 'traffic_stats'
