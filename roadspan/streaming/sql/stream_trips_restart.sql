WITH runs AS (
    SELECT *, if(arrived < '2025-04-03 08:00:15', 1, 2) AS run_no FROM timed_messages
), kept AS (
    SELECT msg_id, run_no
    FROM runs
    WHERE run_no = 1 OR (
        ts_ms <= (SELECT max(ts_ms) FROM runs WHERE run_no = 1 AND radar_id = 'A') - 900000
        AND ts_ms <= (SELECT max(ts_ms) FROM runs WHERE run_no = 1 AND radar_id = 'B') - 900000
    ) IS NOT TRUE
)
SELECT plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation, greatest(a.run_no, b.run_no) AS run_no
FROM paired_messages
JOIN kept a ON a.msg_id = msg_id_a
JOIN kept b ON b.msg_id = msg_id_b
