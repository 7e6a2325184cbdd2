SELECT
    msg_id,
    topic,
    plate,
    avg_speed_kmh AS published_kmh,
    fine_eur AS published_eur,
    round(3.0::DOUBLE / ((ts_ms_b - ts_ms_a) / 3600000.0::DOUBLE), 1) AS correct_kmh,
    CASE WHEN correct_kmh > 160 THEN 1500 WHEN correct_kmh > 150 THEN 400 WHEN correct_kmh > 140 THEN 135
         WHEN correct_kmh > 130 THEN 90 WHEN correct_kmh > 110 THEN 68 ELSE 0 END AS correct_eur,
    published_eur - correct_eur AS overcharge_eur
FROM result_fields
WHERE topic IN ('all_vehicles', 'violations') AND ts_ms_b > ts_ms_a
  AND (published_kmh IS DISTINCT FROM correct_kmh OR published_eur IS DISTINCT FROM correct_eur)
