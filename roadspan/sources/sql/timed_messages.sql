SELECT msg_id, make_timestamp(epoch_us(broker_ts)) AS arrived, plate, radar_id, ts_ms
FROM radar_fields
WHERE plate IS NOT NULL AND radar_id IS NOT NULL AND ts_ms IS NOT NULL
