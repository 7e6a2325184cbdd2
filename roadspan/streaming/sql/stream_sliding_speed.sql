SELECT
    make_timestamp_ms(start_ms) AS window_start,
    count(*) AS trips,
    count(*) FILTER (violation) AS violations,
    avg(avg_speed_kmh) AS mean_speed_kmh
FROM (SELECT *, (ts_ms_b // 60000 - unnest(range(5))) * 60000 AS start_ms FROM paired_messages)
WHERE start_ms + 300000 < (SELECT progress_ms FROM pairing_progress) - 2700000
GROUP BY 1
