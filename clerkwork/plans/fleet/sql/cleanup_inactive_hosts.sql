SELECT lower(machinename) AS host, max(polled_at) AS last_seen,
    date_sub('day', last_seen, TIMESTAMP '2021-01-01')::INT AS days_silent, count(DISTINCT polled_at) AS polls
FROM host_services
GROUP BY 1 HAVING last_seen < TIMESTAMP '2020-12-02'
