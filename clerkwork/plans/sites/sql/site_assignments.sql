-- Every element of every object's assignments, with its levels other than Limited Access.
SELECT object_id, site_id, entry_no::INT AS entry_no, a.*,
    [l FOR l IN a.levels IF lower(l) <> 'limited access'] AS real_levels
FROM (
    SELECT object_id, site_id, generate_subscripts(assignments, 1) AS entry_no, unnest(assignments) AS a
    FROM site_objects
) WHERE a IS NOT NULL
