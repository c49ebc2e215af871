SELECT title || ' (' || added_date || ') [' || coalesce(description, 'No description') || ']' AS label
FROM videos_by_actor
WHERE actor = 'Orvane Teskilo' AND regexp_matches(title, '[rR][iI][vV][eE][rR]')
