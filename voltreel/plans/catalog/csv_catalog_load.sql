WITH winners AS (
    SELECT lower(fields[1]) AS video_id, nullif(fields[2], '') AS title,
        TRY_CAST(fields[3] AS INTEGER) AS release_year,
        nullif(fields[4], '') AS video_type, nullif(fields[5], '') AS mpaa_rating
    FROM (SELECT *, string_split(line, ',') AS fields FROM file_lines WHERE file_name = 'videos.csv')
    WHERE len(fields) = 5
        AND regexp_full_match(fields[1], '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        AND regexp_full_match(fields[3], '([0-9]{4})?')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY lower(fields[1]))
)
SELECT *, if(video_id IN (SELECT video_id FROM videos), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT video_id, title, release_year, video_type, mpaa_rating, 'kept'
FROM videos ANTI JOIN winners USING (video_id)
