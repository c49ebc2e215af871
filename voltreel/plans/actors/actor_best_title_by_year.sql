SELECT release_year, if(score > 0, title, '') AS title, score AS rating
FROM (
    SELECT release_year, title, if(rating > 0 AND NOT isnan(rating), rating, 0)::FLOAT AS score
    FROM videos_by_actor
    WHERE actor = 'Orvane Teskilo' AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release_year ORDER BY score DESC, title NULLS LAST) = 1
)
