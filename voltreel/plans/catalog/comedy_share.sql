SELECT years.release_year, count(video_id) AS video_count,
    count(*) FILTER (list_contains(genres, 'Comedy')) AS comedy_count,
    100 * comedy_count / nullif(video_count, 0) AS comedy_percent
FROM (VALUES (2013), (2014)) AS years (release_year)
LEFT JOIN videos ON release_date = years.release_year::VARCHAR
GROUP BY years.release_year
