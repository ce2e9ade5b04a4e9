WITH RECURSIVE heirs AS (
    SELECT object_id, object_id AS source_id, 0 AS distance FROM site_objects WHERE has_unique
    UNION ALL
    SELECT o.object_id, h.source_id, h.distance + 1
    FROM heirs h JOIN site_objects o ON o.parent_id = h.object_id WHERE o.has_unique IS NOT TRUE
)
SELECT object_id, source_id, distance FROM site_objects LEFT JOIN heirs USING (object_id)
