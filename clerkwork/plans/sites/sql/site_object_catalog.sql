SELECT o.object_id,
    CASE
        WHEN o.kind = 'Web' THEN 'Site'
        WHEN o.kind = 'ListItem' AND o.fs_type = 'Folder' THEN 'Folder'
        WHEN o.kind = 'ListItem' AND o.file_name IS NOT NULL THEN 'File'
        WHEN o.kind = 'ListItem' THEN 'List Item'
        ELSE 'List or Library'
    END AS object_type,
    if(object_type IN ('Folder', 'File'), o.file_name, o.title) AS title,
    CASE object_type
        WHEN 'Site' THEN o.web_url
        WHEN 'List Item' THEN concat(replace(o.web_url, o.web_path, ''), l.form_path, '?ID=', o.item_no)
        ELSE concat(replace(o.web_url, o.web_path, ''), o.object_path)
    END AS url
FROM site_objects o LEFT JOIN site_objects l ON l.object_id = o.list_id
