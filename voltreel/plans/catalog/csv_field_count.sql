SELECT word, count(*) AS word_count
FROM (
    SELECT unnest(string_split(rtrim(line, ','), ',')[2:]) AS word
    FROM file_lines
    WHERE file_name = 'videos.csv'
)
GROUP BY ALL
