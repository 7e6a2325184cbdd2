WITH changes AS (
    SELECT ts_ms_a AS ts_ms, 1 AS change FROM distinct_trips
    UNION ALL SELECT ts_ms_b, -1 FROM distinct_trips
    UNION ALL SELECT ts_ms_b // 3600000 * 3600000, 0 FROM distinct_trips
), levels AS (
    SELECT ts_ms, sum(sum(change)) OVER (ORDER BY ts_ms) AS inside, lead(ts_ms) OVER (ORDER BY ts_ms) - ts_ms AS lasts
    FROM changes
    GROUP BY ts_ms
)
SELECT
    date_trunc('hour', make_timestamp_ms(ts_ms)) AS hour_start,
    max(inside)::BIGINT AS peak_vehicles,
    first(ts_ms ORDER BY inside DESC, ts_ms) AS peak_ts_ms,
    sum(inside * lasts) / 3600000 AS mean_vehicles
FROM levels
WHERE inside > 0
GROUP BY 1
