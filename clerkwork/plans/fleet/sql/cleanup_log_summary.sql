SELECT full_path, min(logged) AS started_at, count(*) AS events,
    count(*) FILTER (fields[2] IN ('8', '99', '100')) AS errors,
    round_even(date_diff('second', min(logged), max(logged)) / 3600, 0)::BIGINT AS elapsed_hours,
    round_even(date_diff('second', min(logged), max(logged)) / 60, 0)::BIGINT AS elapsed_minutes
FROM (
    SELECT full_path, string_split(line, chr(9)) AS fields, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS logged
    FROM $share_lines WHERE file_name = 'cleanup.log'
) WHERE len(fields) >= 4 AND strftime(logged, '%Y-%m-%d %H:%M:%S') = fields[1]
GROUP BY full_path
