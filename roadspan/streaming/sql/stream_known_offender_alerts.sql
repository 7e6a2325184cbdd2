SELECT msg_id, plate, ts_ms, past_violations
FROM timed_messages
JOIN (SELECT plate, count(*) AS past_violations FROM distinct_trips WHERE violation GROUP BY plate) USING (plate)
WHERE radar_id = 'A' AND plate <> 'NOREAD' AND past_violations >= 3
