SELECT
    l.*,
    t.avg_speed_kmh AS radar_kmh,
    radar_kmh - l.speed_kmh AS error_kmh,
    CASE WHEN radar_kmh IS NULL THEN 'untimed' WHEN radar_kmh > 110 AND l.speed_kmh <= 110 THEN 'false_alarm'
         WHEN radar_kmh <= 110 AND l.speed_kmh > 110 THEN 'missed' ELSE 'agree' END AS verdict
FROM credible_logs l
LEFT JOIN distinct_trips t ON t.plate = l.plate AND t.ts_ms_a BETWEEN l.ts_ms_a - 5000 AND l.ts_ms_a + 5000
QUALIFY row_number() OVER (
    PARTITION BY l.plate, l.ts_ms_a, l.speed_kmh ORDER BY abs(t.ts_ms_a - l.ts_ms_a), t.ts_ms_a, t.ts_ms_b
) = 1
