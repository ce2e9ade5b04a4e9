SELECT url[-11:-8]::INT AS year, count(*) AS sitemaps, sum(n)::BIGINT AS articles, max(n) AS largest
FROM (
    SELECT split_part(line, ',', 1) AS url, max(split_part(line, ',', 2)::BIGINT) AS n
    FROM $share_lines
    WHERE file_name = 'counts.csv' AND regexp_full_match(line, '[^,]*article-\d{4}-\d{2}\.xml,\d{1,9}')
    GROUP BY 1
) GROUP BY 1
