SELECT plate, radar_id, ts_ms, min(arrived) AS received_at, if(min(side) = max(side), min(side), 'both') AS origin
FROM (
    SELECT plate, radar_id, ts_ms, make_timestamp(epoch_us(received_at)) AS arrived, 'archive' AS side FROM detections
    UNION ALL SELECT plate, radar_id, ts_ms, arrived, 'topic' FROM timed_messages
)
GROUP BY 1, 2, 3
