SELECT list_no, plate, avg_speed_kmh, violation, detected_at
FROM result_fields
WHERE topic = 'all_vehicles' AND list_no <= 20
