SELECT DISTINCT plate, radar_id, ts_ms FROM timed_messages
