-- The own grants of every object that a scan reaches.
SELECT root_id, object_type, c.title, url, has_unique, users, principal_type, permissions, granted_through,
    in_default, in_recursive
FROM $site_scan_scope
JOIN $site_object_catalog c USING (object_id)
JOIN $site_grant_rows USING (object_id)
JOIN site_objects USING (object_id)
