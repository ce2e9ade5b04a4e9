-- The first row of each site collection's permission report.
SELECT object_id AS root_id, 'Site Collection' AS object_type, title, web_url AS url, true AS has_unique,
    (SELECT coalesce(string_agg(u.title, ',' ORDER BY u.title), '')
        FROM site_users u WHERE u.site_id = o.site_id AND u.is_site_admin) AS users,
    'Site Collection Administrators' AS principal_type, 'Site Owner' AS permissions,
    'Direct Permissions' AS granted_through
FROM site_objects o WHERE kind = 'Web' AND parent_id IS NULL
