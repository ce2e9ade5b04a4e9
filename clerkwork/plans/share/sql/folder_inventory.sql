SELECT f.full_path AS folder_path, (len(string_split(f.full_path, '/')) - 1)::INT AS depth,
    count(*) FILTER (e.is_folder) AS subfolders, count(*) FILTER (NOT e.is_folder) AS files,
    coalesce(sum(e.size_bytes) FILTER (NOT e.is_folder), 0)::BIGINT AS total_bytes,
    max(e.modified_at) FILTER (NOT e.is_folder) AS newest_file
FROM (FROM share_entries WHERE is_folder) f
-- '0' is the character after '/', so this range holds the paths that begin with the folder and a '/'.
LEFT JOIN share_entries e ON e.full_path >= f.full_path || '/' AND e.full_path < f.full_path || '0'
GROUP BY f.full_path
