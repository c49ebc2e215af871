SELECT line, count(*) AS total_count
FROM click_feed
WHERE feed = 1 AND line IS NOT NULL
GROUP BY ALL
