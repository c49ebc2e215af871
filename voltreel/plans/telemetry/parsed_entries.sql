-- Each entry of the device log once, with its fields and the reason it is invalid, if any.
WITH pieces AS (
    SELECT *, list_transform(
        string_split(rtrim(regexp_replace(payload, '[\[\]''u]', '', 'g'), ','), ','),
        lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS fields
    FROM (SELECT DISTINCT * FROM device_log)
)
SELECT entry_id, received_at, payload, fields[1] AS device_id, fields[3] AS packet,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
        THEN TRY_CAST(fields[2] AS INTEGER)::BIGINT END AS sample_time,
    CASE
        WHEN payload IS NULL THEN 'missing'
        WHEN len(fields) <> 3 THEN 'field_count'
        WHEN device_id = '' THEN 'device_id'
        WHEN sample_time IS NULL THEN 'sample_time'
        WHEN NOT regexp_full_match(packet, '[0-9a-fA-F]{20,}') THEN 'packet'
    END AS reason
FROM pieces
