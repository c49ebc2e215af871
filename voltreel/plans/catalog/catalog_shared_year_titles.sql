WITH shared AS (SELECT release_year FROM videos INTERSECT SELECT release_year FROM movies)
SELECT entries.*
FROM ({{catalog_union}}) AS entries
JOIN shared ON entries.release_year IS NOT DISTINCT FROM shared.release_year
