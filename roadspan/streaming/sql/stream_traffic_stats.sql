SELECT
    make_timestamp_ms(ts_ms // 30000 * 30000)::VARCHAR AS window_start,
    make_timestamp_ms(ts_ms // 30000 * 30000 + 30000)::VARCHAR AS window_end,
    count(*) AS vehicles_at_a
FROM timed_messages
WHERE radar_id = 'A'
GROUP BY 1, 2
