WITH posted AS (
    SELECT plate, ts_ms_a, ts_ms_b, avg_speed_kmh, coalesce((
        SELECT first(c.limit_kmh ORDER BY c.valid_from DESC, c.change_id DESC)
        FROM limit_changes c
        WHERE c.limit_kmh IS NOT NULL AND epoch_us(c.valid_from) <= t.ts_ms_a * 1000
    ), 110) AS limit_kmh
    FROM distinct_trips t
)
SELECT
    *,
    round(avg_speed_kmh - limit_kmh, 1) AS excess_kmh,
    CASE WHEN excess_kmh > 50 THEN 1500 WHEN excess_kmh > 40 THEN 400 WHEN excess_kmh > 30 THEN 135
         WHEN excess_kmh > 20 THEN 90 WHEN excess_kmh > 0 THEN 68 ELSE 0 END AS fine_eur
FROM posted
WHERE avg_speed_kmh > limit_kmh
