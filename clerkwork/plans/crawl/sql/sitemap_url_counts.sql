SELECT url, host, year, month, len(string_split(body, '<url>')) - 1 AS url_count
FROM (
    SELECT host, (2011 + n // 12)::INT AS year, (n % 12 + 1)::INT AS month,
        printf('https://%s/sitemaps/article-%d-%02d.xml', host, year, month) AS url
    FROM (SELECT DISTINCT host, unnest(range(120)) AS n FROM crawl_pages WHERE spider = 'sitemap')
) LEFT JOIN $latest_sitemaps USING (url)
