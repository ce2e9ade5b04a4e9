WITH RECURSIVE links AS $reporting_lines,
people AS (SELECT DISTINCT [upper(rtrim(prer)), upper(rtrim(pren))] AS person FROM hr_employees),
ways AS (
    SELECT person, [person] AS way FROM people ANTI JOIN links USING (person)
    UNION ALL
    SELECT l.person, list_append(w.way, l.person)
    FROM ways w JOIN links l ON l.supervisor = w.person WHERE NOT list_contains(w.way, l.person)
)
SELECT person[1] AS company, person[2] AS employee_no, (len(way) - 1)::INT AS depth,
    way[1][1] AS head_company, way[1][2] AS head_employee_no
FROM people LEFT JOIN ways USING (person)
QUALIFY row_number() OVER (PARTITION BY person ORDER BY len(way), way[1]) = 1
