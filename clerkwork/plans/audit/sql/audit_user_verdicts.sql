WITH sheets AS $sheet_lines,
users AS (FROM sheets WHERE sheet = 'users'),
reported AS (
    SELECT audit, user_id, count(*) AS report_lines FROM sheets WHERE sheet = 'report' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM users u WHERE u.audit = r.audit AND u.user_id = r.user_id) THEN 'unknown_user'
    WHEN NOT EXISTS (
        FROM users u WHERE u.audit = r.audit AND u.user_id = r.user_id AND u.position_number IS NOT NULL
    ) THEN 'no_position'
    WHEN EXISTS (
        FROM users u JOIN sheets e USING (audit, position_number)
        WHERE u.audit = r.audit AND u.user_id = r.user_id AND e.sheet = 'estimated' AND e.permission_name IS NOT NULL
    ) THEN 'authorized'
    ELSE 'not_expected'
END AS verdict
FROM reported r
