SELECT actor, release_year, count(*) AS entry_count,
    count(*) FILTER (isfinite(rating)) AS rating_count,
    avg(rating) FILTER (isfinite(rating)) AS avg_rating,
    first(title ORDER BY rating DESC, title NULLS LAST) FILTER (isfinite(rating)) AS best_title
FROM videos_by_actor
GROUP BY ALL
