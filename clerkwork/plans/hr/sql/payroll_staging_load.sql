SELECT DISTINCT emes,
    nullif(upper(trim(emcm, ' ')), '') AS company, nullif(upper(trim(empid, ' ')), '') AS employee_id,
    nullif(upper(trim(emjbcd, ' ')), '') AS job_code, nullif(upper(trim(emests, ' ')), '') AS status,
    CASE WHEN emdhir BETWEEN 10000000 AND 99999999 THEN try_strptime(emdhir::VARCHAR, '%Y%m%d')::DATE END AS hire_date,
    CASE WHEN embday BETWEEN 10000000 AND 99999999 THEN try_strptime(embday::VARCHAR, '%Y%m%d')::DATE END AS birth_date,
    CASE
        WHEN emdhir <> 0 AND hire_date IS NULL THEN 'bad_hire_date'
        WHEN embday <> 0 AND birth_date IS NULL THEN 'bad_birth_date'
        ELSE 'ok'
    END AS verdict
FROM pay_employees
