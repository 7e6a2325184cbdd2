SELECT
    *,
    ts_ms_b - ts_ms_a AS travel_ms,
    count(*) OVER (PARTITION BY plate_a, ts_ms_a) = 1 AND count(*) OVER (PARTITION BY plate_b, ts_ms_b) = 1 AS sole
FROM misread_candidates
