SELECT DISTINCT host, polled_at, service_name, displayname, service_status,
    coalesce(array_to_string([s FOR s IN requiredservices IF s IS NOT NULL], ','), '') AS required
FROM $latest_polls
