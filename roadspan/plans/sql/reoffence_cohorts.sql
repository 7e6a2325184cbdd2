WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_plates
    FROM (SELECT plate, date_trunc('week', min(day))::DATE AS cohort_week FROM paired_rows WHERE violation GROUP BY 1)
)
SELECT
    cohort_week,
    ((day - cohort_week) // 7)::INTEGER AS weeks_later,
    cohort_plates,
    count(DISTINCT plate) AS active_plates,
    count(DISTINCT plate) FILTER (violation) AS offending_plates
FROM cohorts
JOIN paired_rows USING (plate)
WHERE day >= cohort_week
GROUP BY 1, 2, 3
