SELECT
    msg_id,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN body IS NULL THEN 'not_object'
         WHEN plate IS NULL THEN 'no_plate'
         WHEN coalesce(radar_id, '') NOT IN ('A', 'B') THEN 'bad_radar'
         WHEN ts_ms IS NULL THEN 'no_time'
         WHEN abs(ts_ms - epoch_us(broker_ts) // 1000) > 48 * 3600000 THEN 'bad_clock' END AS reason,
    make_timestamp(epoch_us(broker_ts)) AS broker_ts,
    coalesce(octet_length(msg_value), 0)::INTEGER AS value_bytes
FROM radar_fields
WHERE reason IS NOT NULL
