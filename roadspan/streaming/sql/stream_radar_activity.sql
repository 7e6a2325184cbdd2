WITH kept AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY radar_id ORDER BY ts_ms) > 300000, true) AS opens
    FROM timed_messages
    WHERE radar_id IN ('A', 'B') AND abs(ts_ms - epoch_us(arrived) // 1000) <= 48 * 3600000
)
SELECT radar_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS messages
FROM (SELECT *, count_if(opens) OVER (PARTITION BY radar_id ORDER BY ts_ms) AS spell FROM kept)
GROUP BY radar_id, spell
HAVING last_ts_ms <= (SELECT max(ts_ms) FROM kept) - 1200000
