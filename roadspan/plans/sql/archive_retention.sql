WITH evidence AS (
    SELECT plate, 'A' AS radar_id, ts_ms_a AS ts_ms, true AS needed FROM paired_rows WHERE violation
    UNION SELECT plate, 'B', ts_ms_b, true FROM paired_rows WHERE violation
), judged AS (
    SELECT
        *,
        CASE WHEN max(epoch_us(received_at)) OVER () - epoch_us(received_at) <= 168 * 3600000000 THEN 'recent'
             WHEN needed THEN 'evidence' ELSE 'erased' END AS action
    FROM detections
    LEFT JOIN evidence USING (plate, radar_id, ts_ms)
)
SELECT
    if(action = 'erased', NULL, plate) AS plate,
    radar_id,
    ts_ms,
    make_timestamp(epoch_us(received_at)) AS received_at,
    action
FROM judged
