SELECT plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation, fine_eur
FROM distinct_trips t
WHERE NOT EXISTS (
    SELECT 1 FROM distinct_detections d WHERE d.plate = t.plate AND d.ts_ms > t.ts_ms_a AND d.ts_ms < t.ts_ms_b
)
