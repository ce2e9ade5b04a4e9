WITH RECURSIVE services AS (
    SELECT host, lower(service_name) AS service_name, service_status, requiredservices FROM $latest_polls
), direct AS (
    SELECT host, service_name, lower(unnest(requiredservices)) AS needed FROM services
), closure AS (
    FROM direct
    UNION
    SELECT c.host, c.service_name, d.needed
    FROM closure c JOIN direct d ON d.host = c.host AND d.service_name = c.needed
), judged AS (
    SELECT *, NOT EXISTS (
        FROM services s WHERE s.host = c.host AND s.service_name = c.needed AND s.service_status = 'Running') AS down
    FROM closure c
)
SELECT host, service_name, count(DISTINCT needed) FILTER (needed <> service_name) AS needs,
    count(DISTINCT needed) FILTER (needed <> service_name AND down) AS needs_down,
    count(*) FILTER (needed = service_name) > 0 AS in_cycle
FROM services LEFT JOIN judged USING (host, service_name)
GROUP BY host, service_name
