SELECT
    plate,
    count(*) AS trips,
    count(*) FILTER (avg_speed_kmh > 250) AS impossible_trips,
    count(DISTINCT day) FILTER (avg_speed_kmh > 250) AS impossible_days,
    min(travel_ms) AS min_travel_ms,
    first(ts_ms_a ORDER BY travel_ms, ts_ms_a) AS example_ts_ms_a
FROM distinct_trips
GROUP BY plate
HAVING impossible_days >= 2
