SELECT device_id, count(*) FILTER (sample_time >= 1696291200) AS kept_count,
    count(*) FILTER (sample_time < 1696291200) AS archived_count,
    min(sample_time) FILTER (sample_time >= 1696291200) AS oldest_kept
FROM device_readings
GROUP BY device_id
