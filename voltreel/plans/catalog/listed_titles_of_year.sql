SELECT line_id, line, ['Animation', 'Family'] AS genres
FROM file_lines
WHERE file_name = 'titles.txt' AND regexp_matches(line, '(^|,)[\x00-\x20]*\+?0*2010[\x00-\x20]*,*$')
