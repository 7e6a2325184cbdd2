WITH judged AS (
    SELECT
        r.rule_set_id,
        a.plate,
        round(r.distance_km / ((b.ts_ms - a.ts_ms) / 3600000.0::DOUBLE), 1) AS kmh,
        kmh > r.limit_kmh AS violation,
        round(kmh - r.limit_kmh, 1) AS excess
    FROM detections a
    JOIN detections b ON a.plate = b.plate AND a.radar_id = 'A' AND b.radar_id = 'B'
    JOIN rule_sets r ON b.ts_ms - a.ts_ms BETWEEN 1 AND r.max_travel_ms
), fined AS (
    SELECT *, (
        SELECT first(f.fine_eur ORDER BY f.above_kmh DESC, f.fine_eur DESC)
        FROM fine_tiers f
        WHERE f.rule_set_id = j.rule_set_id AND f.fine_eur IS NOT NULL AND f.above_kmh < j.excess
    ) AS fine
    FROM judged j
)
SELECT
    rule_set_id,
    count(plate) AS trips,
    count(*) FILTER (violation) AS violations,
    count(DISTINCT plate) FILTER (violation) AS offenders,
    coalesce(sum(fine) FILTER (violation), 0)::BIGINT AS total_eur
FROM rule_sets
LEFT JOIN fined USING (rule_set_id)
WHERE distance_km IS NOT NULL AND limit_kmh IS NOT NULL AND max_travel_ms IS NOT NULL
GROUP BY rule_set_id
