SELECT full_path, record_no::INT AS record_no, texts[1] AS title, texts[2] AS url,
    coalesce(texts[3], texts[4]) AS last_updated
FROM (
    SELECT *, [
        CASE WHEN json_type(item, member) = 'VARCHAR' THEN nullif(json_extract_string(item, member), '') END
        FOR member IN ['title', 'url', 'lastUpdated', 'last_edited']] AS texts
    FROM (
        SELECT full_path, generate_subscripts(objects, 1) AS record_no, unnest(objects) AS item
        FROM $json_array_files WHERE file_name = 'articles.json'
    )
)
