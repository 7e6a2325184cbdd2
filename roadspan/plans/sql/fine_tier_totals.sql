SELECT
    fine_eur,
    count(*) AS trips,
    count(*) FILTER (violation) AS violations,
    count(DISTINCT plate) AS plates,
    sum(fine_eur)::BIGINT AS total_eur
FROM paired_rows
GROUP BY fine_eur
