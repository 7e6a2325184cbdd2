SELECT
    time_bucket(INTERVAL 30 SECOND, make_timestamp_ms(ts_ms)) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end,
    count(*) AS vehicles_at_a,
    printf(
        '{"window_start":"%s","window_end":"%s","vehicles_at_a":%d}',
        window_start::VARCHAR, window_end::VARCHAR, vehicles_at_a
    ) AS msg_value
FROM detections
WHERE radar_id = 'A' AND plate IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY 1
