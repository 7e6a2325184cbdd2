SELECT *
FROM (
    SELECT plate, ts_ms, lead(ts_ms) OVER (PARTITION BY plate ORDER BY ts_ms) AS next_ts_ms
    FROM distinct_detections
    WHERE radar_id = 'A'
) a
WHERE next_ts_ms - ts_ms <= 1800000 AND NOT EXISTS (
    SELECT 1 FROM distinct_detections b
    WHERE b.radar_id = 'B' AND b.plate = a.plate AND b.ts_ms > a.ts_ms AND b.ts_ms <= a.next_ts_ms
)
