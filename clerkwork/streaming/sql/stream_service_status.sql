SELECT lower(machinename) AS host, lower(service_name) AS service_name,
    first(service_status ORDER BY polled_at DESC, service_status NULLS LAST) AS service_status,
    min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM host_services
GROUP BY 1, 2
