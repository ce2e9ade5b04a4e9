WITH memberships AS (
    SELECT DISTINCT upper(rtrim(emcm)) AS emcm, emes, upper(rtrim(g.pcdiv)) AS pcdiv, upper(rtrim(g.pccgp)) AS pccgp
    FROM (SELECT emcm, emes, unnest(control_groups) AS g FROM pay_employees)
    WHERE rtrim(g.pcexpd) = '99999999' AND g.pcdiv IS NOT NULL AND g.pccgp IS NOT NULL
), everyone AS (
    SELECT coalesce(pcdiv, '') AS division, coalesce(pccgp, '') AS payroll_group,
        count(*) OVER (PARTITION BY emcm, emes) AS group_count
    FROM (SELECT DISTINCT upper(rtrim(emcm)) AS emcm, emes FROM pay_employees) LEFT JOIN memberships USING (emcm, emes)
)
SELECT division, payroll_group,
    (SELECT min(upper(rtrim(cddesc))) FROM hr_codes
        WHERE upper(rtrim(cdtype)) = 'PR' AND rtrim(cdexpd) = '99999999'
            AND upper(rtrim(cder)) = division AND upper(rtrim(cdfive)) = payroll_group) AS description,
    count(*) AS people, count(*) FILTER (group_count > 1) AS people_in_several
FROM everyone GROUP BY division, payroll_group
