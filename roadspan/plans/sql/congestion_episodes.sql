WITH slow AS (
    SELECT ts_ms_a // 900000 AS window_no, count(*) AS n, quantile_disc(travel_ms, 0.5) AS median_ms
    FROM distinct_trips
    GROUP BY 1
    HAVING median_ms > 180000
)
SELECT
    make_timestamp_ms(min(window_no) * 900000) AS episode_start,
    make_timestamp_ms((max(window_no) + 1) * 900000) AS episode_end,
    sum(n)::BIGINT AS trips,
    max(median_ms) AS worst_median_ms
FROM (SELECT *, window_no - row_number() OVER (ORDER BY window_no) AS episode FROM slow)
GROUP BY episode
