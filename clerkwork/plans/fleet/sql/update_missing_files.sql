SELECT path, count(DISTINCT local_update_id) AS live_updates,
    count(DISTINCT local_update_id) FILTER (approval = 'approved') AS approved_updates
FROM (SELECT local_update_id, approval, lower(unnest(content_files)) AS path FROM patch_updates)
WHERE approval IS DISTINCT FROM 'declined' AND path IS NOT NULL AND path NOT IN (
    SELECT lower(full_path) FROM share_entries WHERE NOT is_folder AND starts_with(full_path, '/content/'))
GROUP BY path
