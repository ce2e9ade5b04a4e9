-- Distinct links between two different known people, each a list of company and number.
WITH people AS (SELECT [upper(rtrim(prer)), upper(rtrim(pren))] FROM hr_employees)
SELECT DISTINCT * FROM (
    SELECT [upper(rtrim(sper)), upper(rtrim(spen))] AS person,
        [upper(rtrim(spsper)), upper(rtrim(spspen))] AS supervisor
    FROM hr_supervisors WHERE spsper IS NOT NULL AND spspen IS NOT NULL
) WHERE person <> supervisor AND person IN (FROM people) AND supervisor IN (FROM people)
