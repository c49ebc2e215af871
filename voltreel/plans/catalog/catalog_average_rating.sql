WITH ratings AS (
    SELECT avg_rating, nullif(
        regexp_extract(avg_rating, '^[\x00-\x20]*([+-]?[0-9]+(\.[0-9]+)?)[\x00-\x20]*$', 1), ''
    )::DECIMAL(38, 18) AS rating
    FROM videos
), totals AS (
    SELECT count(rating) AS rating_count, count(avg_rating) - count(rating) AS skipped_count,
        avg(rating) AS mean_rating,
        (floor(20 * abs(sum(rating)))::BIGINT + rating_count) // (2 * rating_count) AS tenths
    FROM ratings
)
SELECT rating_count, skipped_count, mean_rating,
    if(mean_rating < 0, '-', '') || (tenths // 10) || '.' || (tenths % 10) AS mean_text
FROM totals
