SELECT site_id, lower(login_name) AS group_name, count(DISTINCT object_id) AS objects
FROM $site_assignments a
WHERE principal_type = 'SharePointGroup' AND login_name IS NOT NULL AND len(real_levels) > 0 AND NOT EXISTS (
    FROM (SELECT site_id, unnest(group_names) AS name FROM site_users) m
    WHERE m.site_id = a.site_id AND lower(m.name) = lower(a.login_name)
)
GROUP BY 1, 2
