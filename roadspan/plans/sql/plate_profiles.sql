SELECT
    plate,
    count(*) AS trips,
    count(*) FILTER (violation) AS violations,
    sum(fine_eur)::BIGINT AS total_eur,
    count(DISTINCT day) AS active_days,
    min(ts_ms_a) AS first_ts_ms,
    max(ts_ms_a) AS last_ts_ms,
    avg(avg_speed_kmh) AS mean_kmh,
    max(avg_speed_kmh) AS max_kmh
FROM distinct_trips
GROUP BY plate
