WITH live AS (
    SELECT msg_id
    FROM radar_messages
    WHERE topic = 'radar_events'
    WINDOW its_log AS (PARTITION BY msg_partition)
    QUALIFY (msg_offset <= max(msg_offset) FILTER (broker_ts < '2025-03-31 00:00:00+00') OVER its_log) IS NOT TRUE
), timed AS (
    SELECT * FROM paired_messages WHERE msg_id_a IN (FROM live) AND msg_id_b IN (FROM live)
)
SELECT topic, make_timestamp_ms(ts_ms)::DATE AS day, count(*) AS records, sum(amount)::BIGINT AS total
FROM (
    SELECT 'all_vehicles' AS topic, ts_ms_a AS ts_ms, fine_eur AS amount FROM timed
    UNION ALL SELECT 'violations', ts_ms_a, fine_eur FROM timed WHERE violation
    UNION ALL SELECT 'traffic_stats', min(ts_ms), count(*) FROM timed_messages
    WHERE radar_id = 'A' AND msg_id IN (FROM live) GROUP BY ts_ms // 30000
)
GROUP BY 1, 2
