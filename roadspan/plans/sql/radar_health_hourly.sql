SELECT
    if(radar_id IN ('A', 'B'), radar_id, 'other') AS radar,
    date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(*) AS detections,
    count(*) FILTER (plate IS NULL OR plate = 'NOREAD') AS unread,
    count(*) FILTER (plate <> 'NOREAD' AND NOT regexp_full_match(plate, '[A-Z]{2}-[0-9]{3}-[A-Z]{2}')) AS malformed,
    count(*) FILTER (ts_ms IS NULL) AS no_time,
    count(*) - count(DISTINCT (plate, radar_id, ts_ms)) AS resent,
    count(*) FILTER (delay_ms > 900000) AS late,
    quantile_disc(delay_ms, 0.5) AS median_delay_ms
FROM (SELECT *, epoch_us(received_at) // 1000 - ts_ms AS delay_ms FROM detections)
GROUP BY 1, 2
