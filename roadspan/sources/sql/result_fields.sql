-- The result messages that are JSON objects, with the fields of all three layouts.
SELECT
    msg_id,
    topic,
    make_timestamp(epoch_us(broker_ts)) AS arrived,
    row_number() OVER (PARTITION BY topic ORDER BY broker_ts DESC, msg_id DESC)::INTEGER AS list_no,
    body ->> '$.plate' AS plate,
    if(json_type(body, '$.ts_ms_a') LIKE '%BIGINT', try_cast(body ->> '$.ts_ms_a' AS BIGINT), NULL) AS ts_ms_a,
    if(json_type(body, '$.ts_ms_b') LIKE '%BIGINT', try_cast(body ->> '$.ts_ms_b' AS BIGINT), NULL) AS ts_ms_b,
    try_cast((body -> '$.avg_speed_kmh')::VARCHAR AS DOUBLE) AS avg_speed_kmh,
    if(json_type(body, '$.violation') = 'BOOLEAN', (body ->> '$.violation') = 'true', NULL) AS violation,
    try_cast((body -> '$.excess_kmh')::VARCHAR AS DOUBLE) AS excess_kmh,
    if(json_type(body, '$.fine_eur') LIKE '%BIGINT', try_cast(body ->> '$.fine_eur' AS INTEGER), NULL) AS fine_eur,
    body ->> '$.detected_at' AS detected_at,
    body ->> '$.window_start' AS window_start,
    body ->> '$.window_end' AS window_end,
    if(json_type(body, '$.vehicles_at_a') LIKE '%BIGINT', try_cast(body ->> '$.vehicles_at_a' AS BIGINT), NULL)
        AS vehicles_at_a
FROM (SELECT *, try(decode(msg_value)::JSON) AS body FROM result_messages)
WHERE json_type(body) = 'OBJECT' AND topic IN ('all_vehicles', 'violations', 'traffic_stats')
