SELECT full_path, (row_number() OVER (PARTITION BY full_path ORDER BY line_no))::INT AS record_no,
    fields[2] AS title, fields[3] AS url, fields[1] AS last_updated
FROM (
    SELECT *, [
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM $share_lines
    WHERE file_name = 'articles.csv' AND line <> 'lastUpdated,title,url'
        AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){3}')
)
