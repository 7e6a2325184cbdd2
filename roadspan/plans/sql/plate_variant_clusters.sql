WITH RECURSIVE links AS (
    SELECT plate_a AS plate, plate_b AS other FROM misread_candidates
    UNION SELECT plate_b, plate_a FROM misread_candidates
), reach AS (
    SELECT plate, plate AS member FROM links
    UNION SELECT reach.plate, links.other FROM reach JOIN links ON links.plate = reach.member
), seen AS (
    SELECT plate AS member, count(*) AS times FROM distinct_detections GROUP BY 1
)
SELECT plate, first(member ORDER BY times DESC, member) AS main_plate, count(*) AS cluster_size
FROM reach
JOIN seen USING (member)
GROUP BY plate
