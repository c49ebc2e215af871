WITH deliveries AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS delivery_count
    FROM device_log
    GROUP BY ALL
), entries AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS entry_count,
        count(reason) AS invalid_count,
        count(*) FILTER (reason IS NULL AND epoch_us(received_at) > (sample_time + 60) * 1000000)
            AS delayed_count
    FROM ({{parsed_entries}})
    GROUP BY ALL
)
SELECT * FROM deliveries JOIN entries USING (hour_start)
