SELECT full_path, size_bytes, count(DISTINCT local_update_id) AS declined_updates
FROM share_entries
LEFT JOIN (SELECT local_update_id, approval, unnest(content_files) AS path FROM patch_updates)
    ON lower(path) = lower(full_path)
WHERE NOT is_folder AND starts_with(full_path, '/content/')
GROUP BY full_path, size_bytes
HAVING count(local_update_id) FILTER (approval IS DISTINCT FROM 'declined') = 0
