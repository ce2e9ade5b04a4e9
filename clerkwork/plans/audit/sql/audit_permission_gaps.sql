WITH sheets AS $sheet_lines,
report AS (FROM sheets WHERE sheet = 'report' AND user_id IS NOT NULL),
held AS (
    SELECT DISTINCT audit, user_id, t.permission_name, true AS is_held
    FROM report JOIN audit_titles t USING (report_title) WHERE t.permission_name IS NOT NULL
), expected AS (
    SELECT DISTINCT audit, u.user_id, e.permission_name, true AS is_expected
    FROM sheets u JOIN sheets e USING (audit, position_number)
    WHERE u.sheet = 'users' AND e.sheet = 'estimated' AND e.permission_name IS NOT NULL
        AND EXISTS (FROM report r WHERE r.audit = u.audit AND r.user_id = u.user_id)
)
SELECT audit, user_id, permission_name,
    CASE WHEN is_held AND is_expected THEN 'authorized' WHEN is_held THEN 'excess' ELSE 'missing' END AS finding
FROM held FULL JOIN expected USING (audit, user_id, permission_name)
