WITH counts AS (
    SELECT feed, time_bucket(INTERVAL 4 SECOND, received_at) AS window_start, line, count(*) AS n
    FROM click_feed
    GROUP BY ALL
)
SELECT window_start, line, one.n + two.n AS total_count
FROM counts AS one JOIN counts AS two USING (window_start, line)
WHERE one.feed = 1 AND two.feed = 2
