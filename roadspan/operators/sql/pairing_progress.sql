-- The newest time that both radars have reached; null until both have reported.
SELECT if(count(*) = 2, min(newest), NULL) AS progress_ms
FROM (SELECT max(ts_ms) AS newest FROM timed_messages WHERE radar_id IN ('A', 'B') GROUP BY radar_id)
