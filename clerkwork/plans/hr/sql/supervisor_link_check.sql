WITH people AS (
    SELECT upper(rtrim(prer)) AS prer, upper(rtrim(pren)) AS pren, upper(rtrim(prcknm)) AS prcknm FROM hr_employees
), links AS (
    SELECT DISTINCT upper(rtrim(sper)) AS company, upper(rtrim(spen)) AS employee_no,
        upper(rtrim(spsper)) AS supervisor_company, upper(rtrim(spspen)) AS supervisor_no,
        upper(rtrim(spspnm)) AS typed_name
    FROM hr_supervisors
)
SELECT * FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM people WHERE prer = company AND pren = employee_no) THEN 'unknown_employee'
        WHEN NOT EXISTS (FROM people WHERE prer = supervisor_company AND pren = supervisor_no) THEN 'unknown_supervisor'
        WHEN company = supervisor_company AND employee_no = supervisor_no THEN 'self_link'
        WHEN NOT EXISTS (FROM people WHERE prer = supervisor_company AND pren = supervisor_no AND prcknm = typed_name)
            THEN 'stale_name'
    END AS finding
    FROM links
) WHERE finding IS NOT NULL
