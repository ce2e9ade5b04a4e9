SELECT DISTINCT
    rtrim(e.empid) AS employee_id, rtrim(e.emfn) AS first_name, rtrim(e.emln) AS last_name, rtrim(e.emmail) AS email,
    CASE WHEN e.emdhir BETWEEN 10000000 AND 99999999
        THEN strftime(try_strptime(e.emdhir::VARCHAR, '%Y%m%d'), '%m/%d/%Y') END AS hire_date,
    CASE WHEN e.embday BETWEEN 10000000 AND 99999999
        THEN strftime(try_strptime(e.embday::VARCHAR, '%Y%m%d'), '%m/%d') END AS birth_date,
    CASE
        WHEN upper(trim(e.empid, ' ')) IN (
            SELECT upper(rtrim(cdfive)) FROM hr_codes WHERE upper(rtrim(cdtype)) = 'ADMIN') THEN 'Admin'
        WHEN job_code = 'DRV' THEN 'Employee'
        WHEN job_code = 'OFF' THEN 'Group Manager'
        WHEN job_code = 'EXE' THEN 'Executive Manager'
        ELSE ''
    END AS role,
    'US' AS country_code, rtrim(s.empid) AS supervisor_id, 'en' AS language,
    CASE job_code WHEN 'DRV' THEN left(rtrim(e.emdcg), 1) WHEN 'OFF' THEN left(rtrim(e.prl02), 1) ELSE '' END
        AS cost_center,
    CASE job_code WHEN 'DRV' THEN rtrim(e.pccgp) ELSE 'OFFICE' END AS payroll_group,
    CASE job_code WHEN 'DRV' THEN rtrim(c.cddesc) ELSE 'OFFICE' END AS payroll_group_description,
    rtrim(e.emdcg) AS control_group, rtrim(e.emjbcd) AS security_group,
    CASE
        WHEN job_code IN ('OFF', 'EXE') THEN rtrim(e.prtitl)
        WHEN job_code = 'DRV' AND upper(rtrim(e.emjbds)) = 'DTE' THEN 'DRIVER TRAINEE'
        WHEN job_code = 'DRV' AND upper(rtrim(e.emjbds)) = 'DTR' THEN 'DRIVER TRAINER'
        ELSE 'DRIVER'
    END AS job_title,
    list_min([rtrim(a.txt) FOR a IN e.attrs IF upper(rtrim(a.attr)) = 'AZUREEMAIL']) AS username,
    '' AS password
FROM $roster_combinations e
LEFT JOIN hr_codes c ON upper(rtrim(c.cdtype)) = 'PR' AND rtrim(c.cdexpd) = '99999999'
    AND upper(rtrim(c.cdfive)) = upper(rtrim(e.pccgp)) AND upper(rtrim(c.cder)) = upper(rtrim(e.pcdiv))
LEFT JOIN pay_employees s ON upper(rtrim(s.emcm)) = upper(rtrim(e.emcm)) AND s.emes = e.emspes
