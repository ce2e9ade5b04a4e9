SELECT rtrim(emcm) AS emcm, emes, arg_min(reason, list_position(['listed', 'driver', 'office'], reason)) AS reason
FROM $roster_combinations
GROUP BY 1, 2
