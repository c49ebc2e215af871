WITH heads AS (
    SELECT device_id, split_part(payload, ',', 1) AS head, strpos(head, '''') AS quote_at,
        if(quote_at > 1 AND head[quote_at - 1] = 'u', left(head, quote_at - 2) || head[quote_at:], head)
            AS unmarked
    FROM ({{decoded_entries}})
), spellings AS (
    SELECT regexp_replace(translate(unmarked, '[]''', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            AS sent_id,
        device_id, count(*) AS entry_count
    FROM heads
    GROUP BY ALL
)
SELECT *, sent_id <> device_id AS altered, count(*) OVER (PARTITION BY device_id) > 1 AS merged
FROM spellings
