SELECT DISTINCT chart, employee_id, rtrim(prcknm) AS name, rtrim(prl03) AS dept, rtrim(prtitl) AS title,
    supervisor AS reports_to
FROM (
    SELECT *, unnest([
        CASE WHEN rtrim(prl01) = '001' AND upper(rtrim(prl02)) = 'XTT' THEN 'ops' END,
        CASE WHEN rtrim(prer) = '044' AND upper(rtrim(prl03)) = 'ADM' THEN 'tech' END]) AS chart
    FROM $staff_with_supervisors
) WHERE prtedh = 0 AND upper(rtrim(prsec)) <> 'DRV' AND chart IS NOT NULL
