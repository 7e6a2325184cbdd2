WITH best AS (
    SELECT *
    FROM distinct_trips
    WHERE violation AND avg_speed_kmh <= 250
    QUALIFY row_number() OVER (PARTITION BY plate, day ORDER BY avg_speed_kmh DESC, ts_ms_a) = 1
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY avg_speed_kmh DESC, ts_ms_a, plate)::INTEGER AS place,
    plate,
    ts_ms_a,
    avg_speed_kmh
FROM best
QUALIFY place <= 10
