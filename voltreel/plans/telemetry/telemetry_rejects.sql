SELECT entry_id, received_at, payload, reason
FROM ({{parsed_entries}})
WHERE reason IS NOT NULL
