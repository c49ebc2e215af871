SELECT release_year, title FROM videos
UNION ALL
SELECT release_year, title FROM movies
