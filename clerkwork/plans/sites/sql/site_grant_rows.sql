SELECT a.object_id, a.entry_no,
    if(a.principal_type = 'SharePointGroup', coalesce(string_agg(u.title, ',' ORDER BY u.title), ''), a.title) AS users,
    a.principal_type, array_to_string(a.real_levels, ',') AS permissions,
    if(a.principal_type = 'SharePointGroup', 'SharePoint Group: ' || a.login_name, 'Direct Permissions')
        AS granted_through
FROM $site_assignments a
LEFT JOIN site_users u
    ON u.site_id = a.site_id AND list_contains([lower(g) FOR g IN u.group_names IF g IS NOT NULL], lower(a.login_name))
WHERE permissions <> ''
GROUP BY a.object_id, a.entry_no, a.principal_type, a.title, a.real_levels, a.login_name
HAVING a.principal_type IS DISTINCT FROM 'SharePointGroup' OR count(u.login_name) > 0
