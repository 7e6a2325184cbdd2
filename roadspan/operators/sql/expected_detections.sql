SELECT plate, 'A' AS radar_id, ts_ms_a AS ts_ms FROM credible_logs
UNION ALL
SELECT plate, 'B', ts_ms_a + floor(3.0::DOUBLE / speed_kmh * 3600000.0::DOUBLE)::BIGINT FROM credible_logs
