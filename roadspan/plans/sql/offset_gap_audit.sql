SELECT
    source,
    topic,
    msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    make_timestamp(lag(epoch_us(broker_ts)) OVER in_order) AS before_ts,
    make_timestamp(epoch_us(broker_ts)) AS after_ts
FROM (
    SELECT 'radar_messages' AS source, * FROM radar_messages
    UNION ALL SELECT 'result_messages', * FROM result_messages
)
WINDOW in_order AS (PARTITION BY source, topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
