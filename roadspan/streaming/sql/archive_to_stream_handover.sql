WITH known AS (
    SELECT plate, radar_id, ts_ms, bool_or(archived) AS archived
    FROM (
        SELECT plate, radar_id, ts_ms, true AS archived FROM distinct_detections
        UNION ALL
        SELECT plate, radar_id, ts_ms, false FROM timed_messages
    )
    GROUP BY plate, radar_id, ts_ms
)
SELECT
    a.plate,
    a.ts_ms AS ts_ms_a,
    b.ts_ms AS ts_ms_b,
    round(3.0::DOUBLE / ((b.ts_ms - a.ts_ms) / 3600000.0::DOUBLE), 1) AS avg_speed_kmh,
    avg_speed_kmh > 110 AS violation,
    CASE WHEN avg_speed_kmh > 160 THEN 1500 WHEN avg_speed_kmh > 150 THEN 400 WHEN avg_speed_kmh > 140 THEN 135
         WHEN avg_speed_kmh > 130 THEN 90 WHEN avg_speed_kmh > 110 THEN 68 ELSE 0 END AS fine_eur,
    a.archived OR b.archived AS bridged
FROM known a
JOIN known b ON a.plate = b.plate AND b.ts_ms::HUGEINT - a.ts_ms BETWEEN 1 AND 1800000
WHERE a.radar_id = 'A' AND b.radar_id = 'B' AND NOT (a.archived AND b.archived)
