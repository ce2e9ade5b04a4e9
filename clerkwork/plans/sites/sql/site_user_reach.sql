WITH weights AS (SELECT source_id, count(*) AS weight FROM $site_permission_source GROUP BY 1),
applying AS (
    SELECT u.site_id, u.login_name, w.source_id, w.weight, bool_or(len(a.real_levels) > 0) AS opens,
        bool_or(list_contains([lower(l) FOR l IN a.levels], 'full control')) AS controls
    FROM $site_assignments a
    JOIN weights w ON w.source_id = a.object_id
    JOIN site_users u USING (site_id)
    WHERE (a.principal_type = 'User' AND lower(a.login_name) = lower(u.login_name))
        OR (a.principal_type = 'SharePointGroup'
            AND list_contains([lower(g) FOR g IN u.group_names IF g IS NOT NULL], lower(a.login_name)))
    GROUP BY ALL
)
SELECT site_id, login_name, coalesce(sum(weight) FILTER (opens), 0)::BIGINT AS objects,
    coalesce(sum(weight) FILTER (controls), 0)::BIGINT AS full_control_objects
FROM site_users LEFT JOIN applying USING (site_id, login_name)
GROUP BY ALL
