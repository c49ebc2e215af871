WITH logged AS ({{telemetry_ingest_stream}})
SELECT * FROM logged
UNION ALL
SELECT * FROM device_readings ANTI JOIN logged USING (device_id, sample_time, data_type)
