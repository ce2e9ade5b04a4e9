WITH saved AS (
    SELECT full_path, CASE WHEN body IS NULL THEN 'absent' WHEN objects IS NULL THEN 'broken' ELSE 'ok' END AS status,
        [if(json_type(o, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND abs(try_cast(o ->> 'amount' AS DOUBLE)) < 1e12,
            try_cast(o ->> 'amount' AS DECIMAL(28, 2)), 0) FOR o IN if(body IS NULL, [], objects)] AS amounts
    FROM $json_array_files WHERE ends_with(full_path, '.ledger.json')
)
SELECT full_path, status, len(amounts) AS entries,
    list_sum(amounts || [0])::DECIMAL(28, 2) AS balance,
    list_sum([a FOR a IN amounts IF a > 0] || [0])::DECIMAL(28, 2) AS income,
    list_sum([-a FOR a IN amounts IF a < 0] || [0])::DECIMAL(28, 2) AS expense
FROM saved
