WITH folders AS (FROM share_entries WHERE is_folder AND acl IS NOT NULL),
pairs AS (
    SELECT c.full_path AS folder_path, c.acl AS own, p.acl AS above
    FROM folders c JOIN folders p ON p.full_path = regexp_extract(c.full_path, '(?s)^(.*)/', 1)
    WHERE contains(c.full_path, '/')
), expected AS (
    SELECT folder_path, lower(e.identity_ref) AS identity_ref, e.access_type
    FROM (SELECT folder_path, unnest(above) AS e FROM pairs) WHERE contains(e.inheritance_flags, 'ContainerInherit')
), inherited AS (
    SELECT folder_path, lower(e.identity_ref) AS identity_ref, e.access_type
    FROM (SELECT folder_path, unnest(own) AS e FROM pairs) WHERE e.is_inherited
)
SELECT * FROM (
    SELECT *, 'missing' AS finding FROM (FROM expected EXCEPT FROM inherited)
    UNION ALL SELECT *, 'stale' FROM (FROM inherited EXCEPT FROM expected)
) WHERE identity_ref IS NOT NULL AND access_type IS NOT NULL
