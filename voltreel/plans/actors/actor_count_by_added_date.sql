SELECT added_date, count(*) AS video_count
FROM videos_by_actor
WHERE actor = 'Orvane Teskilo'
GROUP BY ALL
