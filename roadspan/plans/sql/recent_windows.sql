SELECT
    list_no,
    window_start,
    window_end,
    vehicles_at_a,
    if(list_no <= 8, coalesce(nullif(right(window_start, 8), ''), '—'), NULL) AS start_label,
    if(list_no <= 8, coalesce(nullif(right(window_end, 8), ''), '—'), NULL) AS end_label
FROM result_fields
WHERE topic = 'traffic_stats' AND list_no <= 20
