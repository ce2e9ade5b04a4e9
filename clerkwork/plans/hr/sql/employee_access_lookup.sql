SELECT company, employee_id, name, org_company, sbu, dept, org_code, position_number, title, security, org_level,
    email, recent_hire_date
FROM $staff_details
WHERE upper(rtrim(prfnm)) IN (SELECT upper(rtrim(cdfive)) FROM hr_codes WHERE upper(rtrim(cdtype)) = 'FNAME')
