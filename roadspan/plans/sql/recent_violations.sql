SELECT list_no, plate, avg_speed_kmh, excess_kmh, fine_eur, detected_at
FROM result_fields
WHERE topic = 'violations' AND list_no <= 20
