-- The report columns of all staff, with the two raw columns that the reports filter on.
SELECT rtrim(prer) AS company, employee_id, rtrim(prcnm) AS name, rtrim(prl01) AS org_company, rtrim(prl02) AS sbu,
    rtrim(prl03) AS dept,
    array_to_string([coalesce(rtrim(part), '') FOR part IN [prl01, prl02, prl03, prl04]], '-') AS org_code,
    rtrim(prpos) AS position_number, rtrim(prtitl) AS title, rtrim(prsec) AS security, rtrim(cddesc) AS org_level,
    rtrim(preml1) AS email, if(prdhah = 0, prdohe, prdhae) AS recent_hire_date, prtede AS term_date,
    supervisor, supervisor_link_name, supervisor_id, supervisor_title, supervisor_email, prfnm, prtedh
FROM $staff_with_supervisors
LEFT JOIN hr_codes ON upper(rtrim(cdtype)) = 'POS'
    AND upper(rtrim(cder)) = upper(rtrim(prer)) AND upper(rtrim(cdfive)) = upper(rtrim(prpos))
