WITH progress AS (
    SELECT
        delivery_no,
        max(max(ts_ms) FILTER (radar_id = 'A')) OVER earlier AS newest_a,
        max(max(ts_ms) FILTER (radar_id = 'B')) OVER earlier AS newest_b
    FROM delivered_messages
    GROUP BY delivery_no
    WINDOW earlier AS (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), kept AS (
    SELECT msg_id, delivery_no
    FROM delivered_messages
    JOIN progress USING (delivery_no)
    WHERE (ts_ms <= newest_a - 900000 AND ts_ms <= newest_b - 900000) IS NOT TRUE
)
SELECT plate, ts_ms_a, ts_ms_b, avg_speed_kmh, greatest(a.delivery_no, b.delivery_no) AS delivery_no
FROM paired_messages
JOIN kept a ON a.msg_id = msg_id_a
JOIN kept b ON b.msg_id = msg_id_b
