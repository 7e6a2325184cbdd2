WITH passages AS (
    SELECT plate, radar_id, ts_ms
    FROM distinct_detections
    WHERE regexp_full_match(plate, '[A-Z]{2}-[0-9]{3}-[A-Z]{2}')
    WINDOW in_order AS (PARTITION BY plate, radar_id ORDER BY ts_ms)
    QUALIFY (abs(ts_ms - if(radar_id = 'A', lag(ts_ms) OVER in_order, lead(ts_ms) OVER in_order)) <= 2000) IS NOT TRUE
), timed AS (
    SELECT
        a.plate,
        a.ts_ms AS ts_ms_a,
        b.ts_ms AS ts_ms_b,
        round(3.0::DOUBLE / ((b.ts_ms - a.ts_ms) / 3600000.0::DOUBLE), 1) AS avg_speed_kmh
    FROM passages a
    JOIN passages b ON a.plate = b.plate AND b.ts_ms - a.ts_ms BETWEEN 1 AND 1800000
    WHERE a.radar_id = 'A' AND b.radar_id = 'B'
      AND NOT EXISTS (SELECT 1 FROM passages p WHERE p.plate = a.plate AND p.ts_ms > a.ts_ms AND p.ts_ms < b.ts_ms)
), cloned AS (
    SELECT plate FROM timed WHERE avg_speed_kmh > 250 GROUP BY plate HAVING count(DISTINCT ts_ms_a // 86400000) >= 2
)
SELECT
    timed.*,
    limit_kmh,
    round(avg_speed_kmh - limit_kmh, 1) AS excess_kmh,
    CASE WHEN excess_kmh > 50 THEN 1500 WHEN excess_kmh > 40 THEN 400 WHEN excess_kmh > 30 THEN 135
         WHEN excess_kmh > 20 THEN 90 WHEN excess_kmh > 0 THEN 68 ELSE 0 END AS fine_eur
FROM timed
ASOF JOIN posted_limits ON ts_ms_a * 1000 >= from_us
WHERE avg_speed_kmh > limit_kmh AND avg_speed_kmh <= 250 AND plate NOT IN (SELECT plate FROM cloned)
  AND NOT EXISTS (
      SELECT 1 FROM detections d
      WHERE d.plate = timed.plate AND d.ts_ms > epoch_us(d.received_at) // 1000
        AND (d.radar_id = 'A' AND d.ts_ms = ts_ms_a OR d.radar_id = 'B' AND d.ts_ms = ts_ms_b)
  )
