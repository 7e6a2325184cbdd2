SELECT
    *,
    CASE WHEN arrived < '2025-04-01 08:00:15' THEN 1 WHEN arrived < '2025-04-03 08:00:15' THEN 2
         WHEN arrived < '2025-04-04 08:00:15' THEN 3 ELSE 4 END AS delivery_no
FROM timed_messages
