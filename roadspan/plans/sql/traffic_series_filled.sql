WITH counts AS (
    SELECT time_bucket(INTERVAL 30 SECOND, seen) AS window_start, count(*) AS n
    FROM well_clocked
    WHERE radar_id = 'A' AND plate IS NOT NULL
    GROUP BY 1
), grid AS (
    SELECT day, day + unnest(range(2880)) * INTERVAL 30 SECOND AS window_start
    FROM (SELECT DISTINCT window_start::DATE AS day FROM counts)
)
SELECT
    window_start,
    coalesce(n, 0) AS vehicles_at_a,
    sum(vehicles_at_a) OVER (ORDER BY window_start RANGE INTERVAL 270 SECOND PRECEDING)::BIGINT AS last_5_min,
    sum(vehicles_at_a) OVER (PARTITION BY day ORDER BY window_start)::BIGINT AS day_total
FROM grid
LEFT JOIN counts USING (window_start)
