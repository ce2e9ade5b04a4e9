SELECT full_path, line_no, numbers[1] AS probe, (len(numbers) - 1)::INT AS list_size,
    CASE WHEN numbers IS NULL THEN 'invalid' WHEN list_contains(numbers[2:], numbers[1]) THEN 'found'
        ELSE 'not found' END AS result
FROM (
    SELECT *, CASE WHEN regexp_full_match(line, '-?\d{1,18}\t-?\d{1,18}( -?\d{1,18})*')
        THEN try_cast(regexp_extract_all(line, '-?\d+') AS BIGINT[]) END AS numbers
    FROM $share_lines WHERE ends_with(full_path, '.nums') AND line <> ''
)
