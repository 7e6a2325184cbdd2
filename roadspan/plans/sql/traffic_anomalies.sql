WITH counts AS (
    SELECT date_trunc('hour', seen) AS hour_start, count(*) AS n
    FROM well_clocked
    WHERE radar_id = 'A' AND plate IS NOT NULL
    GROUP BY 1
), grid AS (
    SELECT day + unnest(range(24)) * INTERVAL 1 HOUR AS hour_start
    FROM (SELECT DISTINCT hour_start::DATE AS day FROM counts)
), centred AS (
    SELECT
        hour_start,
        coalesce(n, 0) AS vehicles,
        (hour(hour_start), isodow(hour_start) > 5) AS peers,
        median(vehicles) OVER (PARTITION BY peers) AS usual
    FROM grid
    LEFT JOIN counts USING (hour_start)
)
SELECT
    hour_start,
    vehicles,
    usual,
    (vehicles - usual) / greatest(1.4826 * median(abs(vehicles - usual)) OVER (PARTITION BY peers), 1) AS score,
    abs(score) > 3.5 AS anomaly
FROM centred
