-- The rows of each host's most recent poll.
SELECT lower(machinename) AS host, * FROM host_services QUALIFY polled_at = max(polled_at) OVER (PARTITION BY host)
