SELECT
    count(*) FILTER (topic = 'all_vehicles') AS total,
    count(*) FILTER (topic = 'violations') AS violations,
    round((1 - violations / greatest(total, 1)) * 100, 1) AS compliance_pct,
    coalesce(round(avg(nullif(avg_speed_kmh, 0)) FILTER (topic = 'all_vehicles'), 1), 0) AS avg_speed,
    coalesce(round(max(nullif(avg_speed_kmh, 0)) FILTER (topic = 'all_vehicles'), 1), 0) AS max_speed,
    max(arrived) FILTER (topic = 'all_vehicles') AS last_update
FROM result_fields
