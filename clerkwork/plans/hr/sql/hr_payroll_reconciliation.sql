WITH hr AS (
    SELECT upper(rtrim(prer)) AS company, upper(rtrim(pren)) AS employee_no, bool_or((prtedh = 0) IS TRUE) AS hr_active
    FROM hr_employees GROUP BY ALL
), payroll AS (
    SELECT '0' || upper(rtrim(emcm)) AS company, upper(rtrim(empid)) AS employee_no,
        bool_or((upper(rtrim(emests)) <> 'ZZ') IS TRUE) AS payroll_active
    FROM pay_employees GROUP BY ALL
)
SELECT company, employee_no,
    CASE WHEN payroll_active IS NULL THEN 'hr_only' WHEN hr_active IS NULL THEN 'payroll_only'
        WHEN hr_active <> payroll_active THEN 'status_differs' END AS finding,
    hr_active, payroll_active
FROM hr FULL JOIN payroll USING (company, employee_no)
WHERE finding IS NOT NULL
