FROM $site_administrator_rows
UNION ALL SELECT * EXCLUDE (in_default, in_recursive) FROM $site_own_grants_in_scope WHERE in_default
