WITH sheets AS $sheet_lines,
leavers AS (
    SELECT lower(trim(preml1, ' ')) AS mail, max(prtede) AS left_on FROM hr_employees WHERE contains(preml1, '@')
    GROUP BY 1 HAVING count(*) = count(*) FILTER (prtedh <> 0)
)
SELECT * FROM (
    SELECT mail, left_on,
        (SELECT count(DISTINCT site_id) FROM site_users WHERE lower(login_name) = mail) AS sites,
        (SELECT count(DISTINCT audit) FROM sheets WHERE sheet = 'report' AND lower(user_id) = split_part(mail, '@', 1))
            AS audits
    FROM leavers
) WHERE sites > 0 OR audits > 0
