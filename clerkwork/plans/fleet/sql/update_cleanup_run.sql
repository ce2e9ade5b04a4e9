WITH actions AS $cleanup_update_actions,
needed AS (
    SELECT lower(unnest(content_files)) AS path
    FROM patch_updates JOIN actions USING (local_update_id) WHERE NOT deleted
)
SELECT 1 AS step_no, 'decline_expired' AS step, count(*) AS examined,
    count(*) FILTER (declined_as = 'expired') AS affected
FROM actions
UNION ALL SELECT 2, 'decline_superseded', count(*), count(*) FILTER (declined_as = 'superseded') FROM actions
UNION ALL SELECT 3, 'delete_obsolete', count(*), count(*) FILTER (deleted) FROM actions
UNION ALL
SELECT 4, 'remove_hosts', count(DISTINCT lower(machinename)), (SELECT count(*) FROM $cleanup_inactive_hosts)
FROM host_services
UNION ALL
SELECT 5, 'delete_content', count(*), count(*) FILTER (NOT EXISTS (FROM needed WHERE path = lower(full_path)))
FROM share_entries WHERE NOT is_folder AND starts_with(full_path, '/content/')
