SELECT
    window_start,
    window_end,
    arg_min(r.vehicles_at_a, list_no) AS vehicles_at_a,
    max(r.vehicles_at_a) AS max_vehicles,
    count(*) AS updates,
    max(arrived) AS updated_at
FROM result_fields r
WHERE topic = 'traffic_stats' AND window_start IS NOT NULL AND window_end IS NOT NULL AND r.vehicles_at_a IS NOT NULL
GROUP BY 1, 2
