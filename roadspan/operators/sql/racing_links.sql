SELECT
    x.plate AS plate_1,
    y.plate AS plate_2,
    count(*) AS joint_runs,
    count(DISTINCT least(x.day, y.day)) AS run_days,
    max(greatest(x.avg_speed_kmh, y.avg_speed_kmh)) AS max_kmh
FROM distinct_trips x
JOIN distinct_trips y ON y.ts_ms_a BETWEEN x.ts_ms_a - 2000 AND x.ts_ms_a + 2000
WHERE x.violation AND y.violation AND abs(x.ts_ms_b - y.ts_ms_b) <= 2000
  AND x.plate < y.plate AND 'NOREAD' NOT IN (x.plate, y.plate)
GROUP BY 1, 2
HAVING run_days >= 2
