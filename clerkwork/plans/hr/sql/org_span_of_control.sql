WITH RECURSIVE links AS $reporting_lines,
below AS (
    SELECT supervisor, person FROM links
    UNION
    SELECT b.supervisor, l.person FROM below b JOIN links l ON l.supervisor = b.person
)
SELECT supervisor[1] AS company, supervisor[2] AS employee_no, direct_reports, total_reports
FROM (SELECT supervisor, count(*) AS direct_reports FROM links GROUP BY 1)
JOIN (SELECT supervisor, count(*) AS total_reports FROM below WHERE person <> supervisor GROUP BY 1) USING (supervisor)
