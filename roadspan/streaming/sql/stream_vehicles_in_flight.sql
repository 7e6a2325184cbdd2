SELECT
    plate,
    max(ts_ms) FILTER (radar_id = 'A') AS last_a_ms,
    max(ts_ms) FILTER (radar_id = 'B') AS last_b_ms,
    CASE WHEN last_a_ms IS NULL OR last_b_ms > last_a_ms THEN 'left'
         WHEN max(max(ts_ms)) OVER () - last_a_ms < 1800000 THEN 'in_flight' ELSE 'overdue' END AS status
FROM timed_messages
WHERE radar_id IN ('A', 'B')
GROUP BY plate
