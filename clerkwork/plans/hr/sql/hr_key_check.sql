SELECT source, upper(rtrim(c)) AS company, upper(rtrim(k)) AS code, count(*) AS row_count,
    count(DISTINCT upper(rtrim(v))) AS value_count
FROM (
    SELECT 'employee' AS source, prer AS c, pren AS k, prpos AS v FROM hr_employees
    UNION ALL SELECT 'supervisor', sper, spen, spspen FROM hr_supervisors
    UNION ALL SELECT 'location', cder, cdfive, cddesc FROM hr_codes WHERE upper(rtrim(cdtype)) = 'LOC'
    UNION ALL SELECT 'position', cder, cdfive, cddesc FROM hr_codes WHERE upper(rtrim(cdtype)) = 'POS'
) WHERE c IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
