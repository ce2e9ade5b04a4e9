-- Stated for plain elements and the one entity that addresses need; the tests of the XML functions cover the rest.
SELECT url AS sitemap_url, entry_no::INT AS entry_no,
    replace(regexp_extract(entry, '<loc>\s*([^<]*?)\s*</loc>', 1), '&amp;', '&') AS loc,
    try_cast(regexp_extract(entry, '<lastmod>\s*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS lastmod
FROM (
    SELECT url, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry
    FROM (SELECT url, regexp_extract_all(body, '(?s)<url\s*>(.*?)</url\s*>', 1) AS entries FROM $latest_sitemaps)
) WHERE loc <> ''
