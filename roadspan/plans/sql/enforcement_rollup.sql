SELECT
    ['hour', 'day', 'all'][1 + grouping(day) + grouping(hour_of_day)] AS level,
    day,
    hour_of_day,
    count(*) AS trips,
    count(*) FILTER (violation) AS violations,
    count(DISTINCT plate) AS plates,
    sum(fine_eur)::BIGINT AS total_eur,
    100 * (1 - violations / trips) AS compliance_pct,
    avg(avg_speed_kmh) AS mean_kmh,
    max(avg_speed_kmh) AS max_kmh
FROM (SELECT *, hour(entered)::INTEGER AS hour_of_day FROM paired_rows)
GROUP BY ROLLUP (day, hour_of_day)
HAVING trips > 0
