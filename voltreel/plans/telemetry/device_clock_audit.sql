SELECT device_id, count(*) FILTER (was_reset) AS reset_count,
    count(*) FILTER (NOT was_reset) AS ahead_count, max(received_at) AS last_fault_at
FROM (SELECT *, sample_time < 946684800 AS was_reset FROM ({{decoded_entries}}))
WHERE was_reset OR epoch_us(received_at) < (sample_time - 60) * 1000000
GROUP BY device_id
