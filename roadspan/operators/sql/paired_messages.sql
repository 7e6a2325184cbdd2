-- One row for each entry message and exit message of a plate that are within the pairing range.
SELECT
    a.plate,
    a.msg_id AS msg_id_a,
    b.msg_id AS msg_id_b,
    a.ts_ms AS ts_ms_a,
    b.ts_ms AS ts_ms_b,
    round(3.0::DOUBLE / ((b.ts_ms - a.ts_ms) / 3600000.0::DOUBLE), 1) AS avg_speed_kmh,
    avg_speed_kmh > 110 AS violation,
    greatest(round(avg_speed_kmh - 110, 1), 0) AS excess_kmh,
    CASE WHEN avg_speed_kmh > 160 THEN 1500 WHEN avg_speed_kmh > 150 THEN 400 WHEN avg_speed_kmh > 140 THEN 135
         WHEN avg_speed_kmh > 130 THEN 90 WHEN avg_speed_kmh > 110 THEN 68 ELSE 0 END AS fine_eur,
    make_timestamp_ms(a.ts_ms)::VARCHAR AS detected_at
FROM timed_messages a
JOIN timed_messages b ON a.plate = b.plate AND b.ts_ms - a.ts_ms BETWEEN 1 AND 1800000
WHERE a.radar_id = 'A' AND b.radar_id = 'B'
