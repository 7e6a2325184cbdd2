SELECT a.plate AS plate_a, a.ts_ms AS ts_ms_a, b.plate AS plate_b, b.ts_ms AS ts_ms_b
FROM unpaired a
JOIN unpaired b ON b.ts_ms BETWEEN a.ts_ms + 1 AND a.ts_ms + 1800000
WHERE a.radar_id = 'A' AND b.radar_id = 'B' AND length(a.plate) = 9 AND length(b.plate) = 9
  AND len([i FOR i IN range(1, 10) IF substr(a.plate, i, 1) <> substr(b.plate, i, 1)]) = 1
