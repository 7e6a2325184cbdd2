SELECT
    radar_id,
    make_timestamp_ms(ts_ms)::DATE AS day,
    count(*) AS expected,
    count(*) FILTER (hit) AS captured,
    captured / expected AS capture_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM detections d
        WHERE d.plate = e.plate AND d.radar_id = e.radar_id AND abs(d.ts_ms - e.ts_ms) <= 10000
    ) AS hit
    FROM expected_detections e
)
GROUP BY 1, 2
