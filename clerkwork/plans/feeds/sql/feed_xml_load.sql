-- Stated for plain elements and the predefined entities; the tests of the XML functions cover the rest.
WITH items AS (
    SELECT full_path, generate_subscripts(found, 1) AS record_no, unnest(found) AS item
    FROM (
        SELECT full_path, flatten([
            regexp_extract_all(run, '(?s)<item>(.*?)</item>', 1) FOR run IN string_split(body, '<?xml')]) AS found
        FROM $share_files WHERE file_name = 'articles.xml'
    )
)
SELECT full_path, record_no::INT AS record_no, texts[1] AS title, texts[2] AS url, texts[3] AS last_updated
FROM (
    SELECT *, [
        nullif(replace(replace(replace(replace(replace(
            regexp_extract(item, '<' || tag || '>([^<]*)</', 1),
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '')
        FOR tag IN ['title', 'url', 'lastUpdated']] AS texts
    FROM items
)
