SELECT count(*) AS title_count, coalesce(sum(length(line) - 6), 0)::BIGINT AS total_length,
    total_length // nullif(title_count, 0) AS whole_mean_length,
    total_length / nullif(title_count, 0) AS mean_length
FROM file_lines
WHERE file_name = 'titles.txt' AND length(line) >= 6
