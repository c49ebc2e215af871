SELECT lower(line) AS video_id, count(*) AS click_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM click_feed
WHERE regexp_full_match(line, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    AND lower(line) NOT IN (SELECT video_id FROM videos)
GROUP BY ALL
