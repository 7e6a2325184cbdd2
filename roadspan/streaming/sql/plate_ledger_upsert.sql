SELECT
    plate,
    count(*) AS violations,
    sum(fine)::BIGINT AS total_eur,
    max(fine) AS max_fine_eur,
    max(ts_ms_b) AS last_ts_ms_b
FROM (
    SELECT plate, ts_ms_a, ts_ms_b, arg_min(fine_eur, list_no) AS fine
    FROM result_fields
    WHERE topic = 'violations'
      AND plate IS NOT NULL AND ts_ms_a IS NOT NULL AND ts_ms_b IS NOT NULL AND fine_eur IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY plate
