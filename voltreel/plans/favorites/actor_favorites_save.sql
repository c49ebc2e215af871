WITH changes AS (
    SELECT title, added_date, true AS saved, last(description ORDER BY video_id) AS new_description
    FROM videos_by_actor
    WHERE actor = 'Orvane Teskilo' AND title <> ''
    GROUP BY title, added_date
)
SELECT title, added_date, release_date, mpaa_rating, genres,
    if(saved, new_description, description) AS description, details
FROM favorite_movies FULL JOIN changes USING (title, added_date)
