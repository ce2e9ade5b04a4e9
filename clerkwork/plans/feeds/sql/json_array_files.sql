-- Every file with the elements of its body, or null unless that is wholly one JSON array of objects.
SELECT * EXCLUDE (elements),
    CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0 THEN elements END AS objects
FROM (
    SELECT *, CASE WHEN try(json_type(body)) = 'ARRAY' THEN try(json_extract(body, '$[*]')) END AS elements
    FROM $share_files WHERE ends_with(full_path, '.json')
)
