SELECT full_path AS folder_path, entry_no::INT AS entry_no, entry.*
FROM (
    SELECT full_path, generate_subscripts(acl, 1) AS entry_no, unnest(acl) AS entry FROM share_entries WHERE is_folder
)
WHERE entry IS NOT NULL
