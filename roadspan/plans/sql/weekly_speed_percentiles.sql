SELECT
    weekday,
    hour_of_day,
    len(speeds) AS trips,
    violation_share,
    speeds[(15 * trips + 99) // 100] AS p15_kmh,
    speeds[(50 * trips + 99) // 100] AS p50_kmh,
    speeds[(85 * trips + 99) // 100] AS p85_kmh
FROM (
    SELECT
        isodow(entered)::INTEGER AS weekday,
        hour(entered)::INTEGER AS hour_of_day,
        avg(violation::INTEGER) AS violation_share,
        list(avg_speed_kmh ORDER BY avg_speed_kmh) AS speeds
    FROM distinct_trips
    WHERE avg_speed_kmh <= 250
    GROUP BY 1, 2
)
