WITH published AS (
    SELECT 'roster' AS report, employee_id AS subject FROM $roster_export
    UNION ALL SELECT 'open_locations', unit_code FROM $open_locations_report
    UNION ALL SELECT 'access_lookup', employee_id FROM $employee_access_lookup
    UNION ALL SELECT 'staff', employee_id FROM $staff_supervisor_report
    UNION ALL SELECT report, employee_id FROM $department_directories
    UNION ALL SELECT chart, employee_id FROM $org_charts
), counted AS (SELECT report, subject, count(*) AS n FROM published GROUP BY ALL)
SELECT report, coalesce(sum(n), 0)::BIGINT AS row_count, count(subject) AS subjects,
    count(subject) FILTER (n > 1) AS repeated_subjects
FROM (SELECT unnest(['roster', 'open_locations', 'access_lookup', 'staff', 'legal', 'risk', 'safety', 'ops', 'tech']) AS report)
LEFT JOIN counted USING (report) GROUP BY report
