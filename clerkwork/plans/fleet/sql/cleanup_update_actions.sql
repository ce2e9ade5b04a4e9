SELECT local_update_id, if(declined_as IS NULL, approval, 'declined') AS approval, declined_as,
    (declined_as IS NOT NULL AND released_at < TIMESTAMP '2020-01-01') IS TRUE AS deleted
FROM (
    SELECT *, CASE
        WHEN approval = 'declined' THEN 'earlier'
        WHEN expires_at < TIMESTAMP '2021-01-01' THEN 'expired'
        WHEN superseded_by <> local_update_id AND superseded_by IN (SELECT local_update_id FROM patch_updates)
            THEN 'superseded'
    END AS declined_as
    FROM patch_updates
)
