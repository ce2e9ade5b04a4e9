WITH RECURSIVE webs AS (
    SELECT object_id, object_id AS root_id, 0 AS web_depth, true AS entered
    FROM site_objects WHERE kind = 'Web' AND parent_id IS NULL
    UNION ALL
    SELECT o.object_id, w.root_id, w.web_depth + 1, w.entered AND o.has_unique IS TRUE
    FROM webs w JOIN site_objects o ON o.parent_id = w.object_id AND o.kind = 'Web'
), lists AS (
    SELECT o.object_id, w.root_id, w.web_depth, w.entered, o.has_unique IS TRUE AS own
    FROM webs w JOIN site_objects o ON o.parent_id = w.object_id
    WHERE o.kind = 'List' AND NOT o.is_hidden AND NOT EXISTS (
        FROM hr_codes WHERE upper(rtrim(cdtype)) = 'XLIST' AND upper(rtrim(cdfive)) = upper(rtrim(o.title)))
)
SELECT object_id, root_id, web_depth, web_depth = 0 AS in_default, entered AS in_recursive FROM webs
UNION ALL SELECT object_id, root_id, web_depth, own AND web_depth = 0, own AND entered FROM lists
UNION ALL
SELECT o.object_id, l.root_id, l.web_depth, false, o.has_unique IS TRUE AND l.entered
FROM lists l JOIN site_objects o ON o.list_id = l.object_id AND o.kind = 'ListItem'
