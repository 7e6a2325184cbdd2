SELECT
    v.plate,
    v.ts_ms_a,
    v.ts_ms_b,
    v.avg_speed_kmh,
    count(*) FILTER (t.ts_ms_a = v.ts_ms_a) AS entry_trips,
    count(*) FILTER (t.ts_ms_b = v.ts_ms_b) AS exit_trips,
    min(t.avg_speed_kmh) AS slowest_kmh,
    slowest_kmh <= 110 AS lawful_reading
FROM distinct_trips v
JOIN distinct_trips t ON t.plate = v.plate AND (t.ts_ms_a = v.ts_ms_a OR t.ts_ms_b = v.ts_ms_b)
WHERE v.violation
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
