WITH dated AS (
    SELECT url, title,
        regexp_replace(
            replace(last_updated, 'This page was last edited on', ''), '^[\s\pZ]+|[\s\pZ]+\z', '', 'g') AS rest,
        CASE
            WHEN regexp_full_match(rest, '\d{1,2} [A-Z][a-z]+ \d{4}, at \d\d:\d\d')
                THEN try_strptime(rest, '%d %B %Y, at %H:%M')
            WHEN regexp_full_match(rest, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(rest, '%Y-%m-%d %H:%M:%S')
        END AS edited
    FROM (FROM $feed_csv_load UNION ALL FROM $feed_json_load UNION ALL FROM $feed_xml_load)
)
SELECT url, first(title ORDER BY edited DESC, title) AS title, max(edited) AS last_updated,
    count(DISTINCT edited) AS versions
FROM dated WHERE url IS NOT NULL AND title IS NOT NULL AND edited IS NOT NULL
GROUP BY url
