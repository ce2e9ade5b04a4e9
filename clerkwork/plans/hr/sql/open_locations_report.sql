SELECT rtrim(eler) AS company, rtrim(ellocation) AS location_code,
    (SELECT min(rtrim(cddesc)) FROM hr_codes
        WHERE upper(rtrim(cdtype)) = 'LOC' AND upper(rtrim(cder)) = upper(rtrim(eler))
            AND upper(rtrim(cdfive)) = upper(rtrim(ellocation))) AS location_description,
    rtrim(eladdress) AS address, rtrim(eladd2) AS address2, rtrim(elcity) AS city, rtrim(elstate) AS state,
    rtrim(elzip) AS zip_code, rtrim(elcounty) AS county, rtrim(elactivity) AS activity,
    rtrim(elfut3[1:10]) AS start_date, rtrim(elfut3[11:20]) AS stop_date, rtrim(elfut3[21:21]) AS training_allowed,
    rtrim(elfut3[22:24]) AS location_type, rtrim(elfut3[25:25]) AS orientation, rtrim(elfut3[26:28]) AS pst_required,
    rtrim(elfut3[29:32]) AS simulated_phone, rtrim(eltl1) AS future_phone, rtrim(eludlp) AS unit,
    rtrim(elfut2) AS naics, rtrim(elsic) AS sic, rtrim(elunt) AS unit_code
FROM hr_locations
WHERE rtrim(eler) IN ('001', '044', '051', '065') AND rtrim(elfut3[11:20]) = ''
