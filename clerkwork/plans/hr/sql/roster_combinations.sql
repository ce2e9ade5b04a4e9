-- Every eligible combination of a payroll row, an open group, an HR record and a position level.
SELECT * FROM (
    SELECT p.*, g.entry.pccgp, g.entry.pcdiv, h.prl02, h.prtitl, upper(rtrim(p.emjbcd)) AS job_code,
        CASE
            WHEN upper(trim(p.empid, ' ')) IN (
                SELECT upper(rtrim(cdfive)) FROM hr_codes WHERE upper(rtrim(cdtype)) = 'ALLOW') THEN 'listed'
            WHEN (rtrim(p.emcm) = '01' AND upper(rtrim(p.emests)) <> 'ZZ' AND upper(rtrim(p.emjbds)) <> 'DTE'
                AND upper(rtrim(p.emdept)) <> 'SHP' AND upper(rtrim(p.empco)) <> 'XX') IS NOT TRUE THEN NULL
            WHEN job_code = 'DRV' AND upper(p.emdcg) LIKE 'D%'
                AND upper(rtrim(g.entry.pccgp)) IN ('185', '185P', '112', '112P', '280', '303') THEN 'driver'
            WHEN job_code = 'OFF' AND upper(rtrim(h.prl02)) = 'DED'
                AND upper(rtrim(h.prl04)) IN ('FFL', 'WGV', 'FOK', 'DPF')
                AND rtrim(c.cddesc) IN ('35', '31') THEN 'office'
        END AS reason
    FROM pay_employees p
    LEFT JOIN LATERAL (
        SELECT unnest([x FOR x IN p.control_groups IF rtrim(x.pcexpd) = '99999999']) AS entry) g ON true
    LEFT JOIN hr_employees h
        ON upper(rtrim(h.prer)) = '0' || upper(rtrim(p.emcm)) AND upper(rtrim(h.pren)) = upper(rtrim(p.empid))
    LEFT JOIN hr_codes c ON upper(rtrim(c.cdtype)) = 'POS'
        AND upper(rtrim(c.cder)) = upper(rtrim(h.prer)) AND upper(rtrim(c.cdfive)) = upper(rtrim(h.prpos))
) WHERE reason IS NOT NULL
