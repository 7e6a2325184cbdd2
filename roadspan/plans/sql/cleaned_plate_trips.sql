WITH cleaned AS (
    SELECT *, upper(regexp_replace(plate, '[^A-Za-z0-9]', '', 'g')) AS bare, upper(trim(radar_id, ' ')) AS radar
    FROM detections
    WHERE regexp_full_match(bare, '[A-Z]{2}[0-9]{3}[A-Z]{2}')
)
SELECT
    a.bare[1:2] || '-' || a.bare[3:5] || '-' || a.bare[6:7] AS plate,
    a.ts_ms AS ts_ms_a,
    b.ts_ms AS ts_ms_b,
    round(3.0::DOUBLE / ((b.ts_ms - a.ts_ms) / 3600000.0::DOUBLE), 1) AS avg_speed_kmh,
    NOT bool_or(a.plate = b.plate AND a.radar_id = 'A' AND b.radar_id = 'B') AS recovered
FROM cleaned a
JOIN cleaned b ON a.bare = b.bare AND b.ts_ms - a.ts_ms BETWEEN 1 AND 1800000
WHERE a.radar = 'A' AND b.radar = 'B'
GROUP BY a.bare, a.ts_ms, b.ts_ms
