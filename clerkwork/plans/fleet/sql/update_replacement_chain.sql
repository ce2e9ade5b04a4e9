WITH RECURSIVE links AS (
    SELECT u.local_update_id, s.local_update_id AS successor
    FROM patch_updates u
    LEFT JOIN patch_updates s ON s.local_update_id = u.superseded_by AND s.local_update_id <> u.local_update_id
), chains AS (
    SELECT local_update_id, local_update_id AS final_update_id, 0 AS hops FROM links WHERE successor IS NULL
    UNION ALL
    SELECT l.local_update_id, c.final_update_id, c.hops + 1
    FROM chains c JOIN links l ON l.successor = c.local_update_id
)
SELECT local_update_id, final_update_id, hops FROM links LEFT JOIN chains USING (local_update_id)
