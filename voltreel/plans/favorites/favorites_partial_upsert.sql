WITH changes AS (
    SELECT title, added_date,
        bool_or(list_contains(written, 'genres')) AS sets_genres,
        bool_or(list_contains(written, 'details')) AS sets_details,
        last(nullif(list_sort(list_distinct(genres)), []) ORDER BY update_id)
            FILTER (list_contains(written, 'genres')) AS new_genres,
        last(details ORDER BY update_id) FILTER (list_contains(written, 'details')) AS new_details
    FROM favorite_updates
    WHERE title <> '' AND added_date IS NOT NULL
    GROUP BY ALL
    HAVING sets_genres OR sets_details
)
SELECT title, added_date, release_date, mpaa_rating, if(sets_genres, new_genres, genres) AS genres,
    description, if(sets_details, new_details, details) AS details
FROM favorite_movies FULL JOIN changes USING (title, added_date)
