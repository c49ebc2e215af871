WITH years AS (
    SELECT release_year, count(*) AS video_count FROM videos GROUP BY ALL
), counts AS (
    SELECT release_year, genre, count(*) AS genre_count FROM ({{video_genres}}) GROUP BY ALL
)
SELECT years.release_year, genre, video_count, genre_count,
    100 * genre_count / video_count AS genre_percent
FROM counts JOIN years ON counts.release_year IS NOT DISTINCT FROM years.release_year
