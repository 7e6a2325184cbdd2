WITH minutes AS (
    SELECT ts_ms // 86400000 AS day_no, ts_ms // 60000 % 1440 AS minute_no, count(*) AS n
    FROM well_clocked
    WHERE radar_id = 'A' AND plate IS NOT NULL
    GROUP BY 1, 2
), quarters AS (
    SELECT day_no, minute_no - since_start AS start_no, sum(n) AS n
    FROM (SELECT *, unnest(range(60)) AS since_start FROM minutes)
    WHERE start_no BETWEEN 0 AND 1380
    GROUP BY 1, 2, since_start // 15
)
SELECT
    make_timestamp_ms(day_no * 86400000)::DATE AS day,
    (SELECT sum(m.n) FROM minutes m WHERE m.day_no = p.day_no)::BIGINT AS day_vehicles,
    make_timestamp_ms(day_no * 86400000 + start_no * 60000) AS peak_start,
    vehicles::BIGINT AS peak_vehicles,
    vehicles / (4 * fullest) AS peak_hour_factor
FROM (SELECT day_no, start_no, sum(n) AS vehicles, max(n) AS fullest FROM quarters GROUP BY 1, 2) p
QUALIFY row_number() OVER (PARTITION BY day_no ORDER BY vehicles DESC, start_no) = 1
