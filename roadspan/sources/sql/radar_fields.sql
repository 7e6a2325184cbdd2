-- Every radar message with its decoded fields; body is null unless the value is a JSON object.
SELECT
    *,
    body ->> '$.plate' AS plate,
    body ->> '$.radar_id' AS radar_id,
    if(json_type(body, '$.ts_ms') LIKE '%BIGINT', try_cast(body ->> '$.ts_ms' AS BIGINT), NULL) AS ts_ms
FROM (
    SELECT *, try(decode(msg_value)::JSON) AS document, if(json_type(document) = 'OBJECT', document, NULL) AS body
    FROM radar_messages
)
