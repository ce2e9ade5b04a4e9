FROM $site_administrator_rows
UNION ALL
SELECT root_id, object_type, c.title, url, has_unique, users, principal_type, permissions, granted_through
FROM $site_scan_scope
JOIN $site_object_catalog c USING (object_id)
JOIN site_objects USING (object_id)
JOIN $site_permission_source s USING (object_id)
JOIN $site_grant_rows g ON g.object_id = s.source_id
