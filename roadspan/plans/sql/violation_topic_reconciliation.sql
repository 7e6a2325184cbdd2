SELECT
    plate,
    ts_ms_a,
    ts_ms_b,
    count(*) FILTER (topic = 'all_vehicles' AND violation) AS in_all_vehicles,
    count(*) FILTER (topic = 'violations') AS in_violations,
    CASE WHEN in_violations = 0 THEN 'missing_in_violations' WHEN in_all_vehicles = 0 THEN 'missing_in_all_vehicles'
         ELSE 'repeated' END AS finding
FROM result_fields
WHERE plate IS NOT NULL AND ts_ms_a IS NOT NULL AND ts_ms_b IS NOT NULL
GROUP BY 1, 2, 3
HAVING in_all_vehicles + in_violations > 0 AND (in_all_vehicles <> 1 OR in_violations <> 1)
