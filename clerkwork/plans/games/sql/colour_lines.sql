-- The lines of score and race files that hold a colour and an integer.
SELECT full_path, folder AS game, file_name = 'scores.txt' AS is_score, line_no, fields[1] AS colour,
    try_cast(fields[2] AS INT) AS number
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS fields FROM $share_lines)
WHERE (is_score OR ends_with(full_path, '.race')) AND regexp_full_match(fields[2], '-?\d{1,9}')
