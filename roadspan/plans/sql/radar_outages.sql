WITH kept AS (
    SELECT radar_id, ts_ms FROM well_clocked WHERE radar_id IN ('A', 'B')
), gaps AS (
    SELECT radar_id, lag(ts_ms) OVER (PARTITION BY radar_id ORDER BY ts_ms) AS from_ts_ms, ts_ms AS to_ts_ms
    FROM kept
    QUALIFY to_ts_ms - from_ts_ms > 600000
)
SELECT *, (
    SELECT count(*) FROM kept k WHERE k.radar_id <> g.radar_id AND k.ts_ms > g.from_ts_ms AND k.ts_ms < g.to_ts_ms
) AS other_radar_rows
FROM gaps g
