WITH listed AS (
    SELECT lower(machinename) AS host, lower(service_name) AS service_name, polled_at,
        bool_or(service_status = 'Running') AS up
    FROM host_services GROUP BY 1, 2, 3
), polls AS (
    SELECT *, lead(polled_at) OVER (PARTITION BY host ORDER BY polled_at) AS next_poll
    FROM (SELECT DISTINCT host, polled_at FROM listed)
), followed AS (
    SELECT host, service_name, polled_at, next_poll, coalesce(up, false) AS is_up,
        count_if(coalesce(up, false)) OVER (PARTITION BY host, service_name ORDER BY polled_at) AS ups_so_far
    FROM (SELECT host, service_name, min(polled_at) AS first_poll FROM listed GROUP BY ALL)
    JOIN polls USING (host) LEFT JOIN listed USING (host, service_name, polled_at)
    WHERE polled_at >= first_poll
)
SELECT host, service_name, min(polled_at) AS down_from, last(next_poll ORDER BY polled_at) AS restored_at,
    count(*) AS down_polls, date_sub('second', min(polled_at), max(coalesce(next_poll, polled_at))) AS down_seconds
FROM followed WHERE NOT is_up GROUP BY host, service_name, ups_so_far
