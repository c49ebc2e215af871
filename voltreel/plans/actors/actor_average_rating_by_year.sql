WITH years AS (
    SELECT release_year, count(*) AS rating_count, sum(rating::DOUBLE) AS total,
        round(10 * abs(total) / rating_count) AS tenths
    FROM videos_by_actor
    WHERE actor = 'Orvane Teskilo' AND isfinite(rating)
    GROUP BY release_year
)
SELECT release_year, rating_count,
    if(total < 0, '-', '') || printf('%.1f', tenths / 10) AS avg_rating
FROM years
