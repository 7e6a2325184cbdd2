SELECT plate, count(*) AS offences, max(tally) AS max_tally, min(ts_ms_a) FILTER (tally >= 3) AS flagged_ts_ms
FROM (
    SELECT *, count(*) OVER (PARTITION BY plate ORDER BY ts_ms_a RANGE 168 * 3600000 - 1 PRECEDING) AS tally
    FROM (SELECT DISTINCT plate, ts_ms_a FROM paired_rows WHERE violation)
)
GROUP BY plate
HAVING max_tally >= 3
