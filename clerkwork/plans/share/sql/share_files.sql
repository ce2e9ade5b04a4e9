-- The files of the share, with their folder and name.
SELECT *, regexp_extract(full_path, '(?s)^(.*)/', 1) AS folder, string_split(full_path, '/')[-1] AS file_name
FROM share_entries WHERE NOT is_folder
