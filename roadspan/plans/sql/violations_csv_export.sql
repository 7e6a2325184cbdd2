SELECT nullif(plate, '') AS plate, avg_speed_kmh, excess_kmh, fine_eur, nullif(detected_at, '') AS detected_at
FROM result_fields
WHERE topic = 'violations'
