WITH RECURSIVE links AS (
    SELECT plate_1 AS plate, plate_2 AS other FROM racing_links
    UNION SELECT plate_2, plate_1 FROM racing_links
), reach AS (
    SELECT plate, plate AS member FROM links
    UNION SELECT reach.plate, links.other FROM reach JOIN links ON links.plate = reach.member
)
SELECT
    plate,
    min(member) AS group_plate,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.plate = reach.plate) AS partners
FROM reach
GROUP BY plate
