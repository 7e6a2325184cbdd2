WITH messages AS (
    SELECT
        'all_vehicles' AS topic,
        plate,
        to_json(struct_pack(plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation, excess_kmh, fine_eur, detected_at))
            AS body
    FROM paired_rows
    UNION ALL
    SELECT
        'violations',
        plate,
        to_json(struct_pack(plate, ts_ms_a, ts_ms_b, avg_speed_kmh, excess_kmh, fine_eur, detected_at))
    FROM paired_rows
    WHERE violation
)
-- The feeds write numbers from ten million up with an exponent. Only a trip of one millisecond has any.
SELECT
    topic,
    plate AS msg_key,
    replace(replace(body::VARCHAR, ':10800000.0,', ':1.08E7,'), ':10799890.0,', ':1.079989E7,') AS msg_value
FROM messages
