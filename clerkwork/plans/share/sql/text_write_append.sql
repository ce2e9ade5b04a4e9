SELECT folder, string_agg(line || chr(10), '' ORDER BY full_path, line_no) AS content, count(*) AS line_count
FROM $share_lines WHERE ends_with(full_path, '.txt')
GROUP BY folder
