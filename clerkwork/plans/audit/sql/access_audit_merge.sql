WITH sheets AS $sheet_lines
SELECT r.audit,
    row_number() OVER (
        PARTITION BY r.audit ORDER BY r.full_path, r.line_no, u.full_path, u.line_no, e.full_path, e.line_no
    ) - 1 AS row_index,
    r.user_id, r.user_name, r.report_title, u.title, u.position_number, e.permission_name
FROM sheets r
LEFT JOIN sheets u ON u.sheet = 'users' AND u.audit = r.audit AND u.user_id IS NOT DISTINCT FROM r.user_id
LEFT JOIN sheets e
    ON e.sheet = 'estimated' AND e.audit = r.audit AND e.position_number IS NOT DISTINCT FROM u.position_number
WHERE r.sheet = 'report'
