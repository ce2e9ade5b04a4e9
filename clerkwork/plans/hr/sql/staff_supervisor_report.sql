SELECT * EXCLUDE (prfnm, prtedh)
FROM $staff_details
WHERE company IN ('001', '044', '051', '065') AND prtedh = 0 AND upper(security) <> 'DRV'
