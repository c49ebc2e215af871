-- The checksum is computed bit by bit, with a shift register.
WITH checked AS (
    SELECT device_id, data_crc, list_reduce(
        list_transform(range(72), lambda i: (bytes[i // 8 + 1] >> (7 - i % 8)) & 1),
        lambda crc, input: xor((crc * 2) % 256, 7 * xor(crc // 128, input)),
        0::BIGINT
    ) AS expected
    FROM ({{decoded_entries}})
)
SELECT device_id, count(*) AS packet_count,
    count(*) FILTER (expected <> data_crc) AS corrupted_count
FROM checked
GROUP BY ALL
