WITH loaded AS (
    SELECT plate, radar_id, ts_ms, min(if(received_at < TIMESTAMPTZ '2025-03-24 00:00:00+00', 1, 2)) AS load_no
    FROM detections
    GROUP BY 1, 2, 3
)
SELECT t.plate, ts_ms_a, ts_ms_b, avg_speed_kmh, fine_eur, greatest(a.load_no, b.load_no) AS load_no
FROM distinct_trips t
JOIN loaded a ON a.plate = t.plate AND a.radar_id = 'A' AND a.ts_ms = t.ts_ms_a
JOIN loaded b ON b.plate = t.plate AND b.radar_id = 'B' AND b.ts_ms = t.ts_ms_b
WHERE violation
