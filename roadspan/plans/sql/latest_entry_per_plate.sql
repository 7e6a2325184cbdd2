SELECT
    *,
    (SELECT min(t.ts_ms_b) FROM distinct_trips t WHERE t.plate = l.plate AND t.ts_ms_a = l.ts_ms_a) AS ts_ms_b,
    (SELECT max(avg_speed_kmh) FROM distinct_trips t WHERE t.plate = l.plate AND t.ts_ms_a = l.ts_ms_a) AS avg_speed_kmh
FROM (
    SELECT plate, count(*) AS entries, max(ts_ms) AS ts_ms_a FROM distinct_detections WHERE radar_id = 'A' GROUP BY 1
) l
