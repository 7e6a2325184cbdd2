SELECT DISTINCT plate, ts_ms_a, speed_kmh
FROM speed_logs
WHERE plate IS NOT NULL AND ts_ms_a IS NOT NULL AND speed_kmh BETWEEN 6 AND 250
