SELECT
    count(*) FILTER (topic = 'all_vehicles') AS total,
    count(*) FILTER (topic = 'violations') AS violations,
    round((1 - violations / greatest(total, 1)) * 100, 1) AS compliance_pct,
    count(*) FILTER (topic = 'all_vehicles' AND violation) AS flagged,
    round((1 - flagged / greatest(total, 1)) * 100, 1) AS true_compliance_pct,
    coalesce(round(avg(nullif(avg_speed_kmh, 0)) FILTER (topic = 'all_vehicles'), 1), 0) AS avg_speed,
    coalesce(round(max(nullif(avg_speed_kmh, 0)) FILTER (topic = 'all_vehicles'), 1), 0) AS max_speed
FROM result_fields
WHERE list_no <= 500
