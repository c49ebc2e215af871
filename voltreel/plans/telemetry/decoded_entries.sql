-- Each valid entry of the device log once, with its packet decoded.
WITH packets AS (
    SELECT *, list_transform(
        range(10), lambda i: TRY_CAST('0x' || substr(packet, 2 * i + 1, 2) AS BIGINT)
    ) AS bytes
    FROM ({{parsed_entries}})
    WHERE reason IS NULL
), floats AS (
    SELECT *, bytes[6] + 256 * (bytes[7] + 256 * (bytes[8] + 256 * bytes[9])) AS bits,
        (bits // 8388608) % 256 AS exponent, bits % 8388608 AS fraction
    FROM packets
)
SELECT entry_id, received_at, payload, device_id, sample_time, bytes, bits,
    ((bytes[5] + 128) % 256 - 128)::INTEGER AS data_type,
    (if(bytes[9] >= 128, -1, 1) * CASE exponent
        WHEN 255 THEN if(fraction = 0, 'inf', 'nan')::DOUBLE
        WHEN 0 THEN fraction * pow(2, -149)
        ELSE (fraction + 8388608) * pow(2, exponent - 150)
    END)::FLOAT AS data_value,
    bytes[10]::INTEGER AS data_crc
FROM floats
