SELECT
    count(*) FILTER (topic = 'all_vehicles') AS total,
    count(*) FILTER (topic = 'violations') AS violations,
    if(total > 0, 'LIVE', 'WAITING') AS feed_status,
    violations > 0 AS violations_red,
    round((1 - violations / greatest(total, 1)) * 100, 1) < 90 AS compliance_red,
    coalesce(round(avg(nullif(avg_speed_kmh, 0)) FILTER (topic = 'all_vehicles'), 1) > 110, false) AS avg_red,
    coalesce(round(max(nullif(avg_speed_kmh, 0)) FILTER (topic = 'all_vehicles'), 1) > 110, false) AS max_red
FROM result_fields
