SELECT msg_id, plate, ts_ms
FROM timed_messages
WHERE radar_id = 'A'
  AND msg_id NOT IN (SELECT msg_id_a FROM paired_messages)
  AND ts_ms < (SELECT progress_ms FROM pairing_progress) - 2700000
