SELECT DISTINCT report, employee_id, rtrim(prcknm) AS name, rtrim(prtitl) AS title, supervisor AS reports_to
FROM (
    SELECT *, CASE
        WHEN rtrim(prl01) = '001' AND upper(rtrim(prl02)) = 'ADM' AND upper(rtrim(prl03)) = 'LEG' THEN 'legal'
        WHEN rtrim(prl01) = '001' AND upper(rtrim(prl02)) = 'RSK' THEN 'risk'
        WHEN upper(rtrim(prl02)) = 'SAS' THEN 'safety'
    END AS report
    FROM $staff_with_supervisors
) WHERE prtedh = 0 AND report IS NOT NULL
