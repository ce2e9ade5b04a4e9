-- Every employee row with each supervisor link, and each record of the supervisor that it names.
SELECT e.*, right(rtrim(e.pren), 6) AS employee_id, rtrim(s.prcknm) AS supervisor,
    rtrim(l.spspnm) AS supervisor_link_name, right(rtrim(s.pren), 6) AS supervisor_id,
    rtrim(s.prtitl) AS supervisor_title, rtrim(s.preml1) AS supervisor_email
FROM hr_employees e
LEFT JOIN hr_supervisors l
    ON upper(rtrim(l.sper)) = upper(rtrim(e.prer)) AND upper(rtrim(l.spen)) = upper(rtrim(e.pren))
LEFT JOIN hr_employees s
    ON upper(rtrim(s.prer)) = upper(rtrim(l.spsper)) AND upper(rtrim(s.pren)) = upper(rtrim(l.spspen))
