SELECT time_bucket(INTERVAL 4 SECOND, received_at) AS window_start, word, count(*) AS word_count
FROM (
    SELECT received_at, unnest(string_split(rtrim(line, ' '), ' ')) AS word
    FROM text_feed
    WHERE NOT regexp_full_match(line, ' +')
)
GROUP BY ALL
