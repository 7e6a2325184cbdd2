SELECT topic, make_timestamp_ms(ts_ms)::DATE AS day, count(*) AS records, sum(amount)::BIGINT AS total
FROM (
    SELECT 'all_vehicles' AS topic, ts_ms_a AS ts_ms, fine_eur AS amount FROM paired_messages
    UNION ALL SELECT 'violations', ts_ms_a, fine_eur FROM paired_messages WHERE violation
    UNION ALL SELECT 'traffic_stats', min(ts_ms), count(*) FROM timed_messages
    WHERE radar_id = 'A' GROUP BY ts_ms // 30000
)
GROUP BY 1, 2
