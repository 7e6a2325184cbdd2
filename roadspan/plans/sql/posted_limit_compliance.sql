WITH ranked AS (
    SELECT
        limit_kmh,
        avg_speed_kmh,
        100 * count(*) OVER (PARTITION BY limit_kmh ORDER BY avg_speed_kmh) AS rank_times_100,
        count(*) OVER (PARTITION BY limit_kmh) AS n
    FROM distinct_trips
    ASOF JOIN posted_limits ON ts_ms_a * 1000 >= from_us
    WHERE avg_speed_kmh <= 250
)
SELECT
    limit_kmh,
    count(*) AS trips,
    count(*) FILTER (avg_speed_kmh > limit_kmh) / count(*) AS violation_share,
    min(avg_speed_kmh) FILTER (rank_times_100 >= 15 * n) AS p15_kmh,
    min(avg_speed_kmh) FILTER (rank_times_100 >= 50 * n) AS p50_kmh,
    min(avg_speed_kmh) FILTER (rank_times_100 >= 85 * n) AS p85_kmh
FROM ranked
GROUP BY limit_kmh
