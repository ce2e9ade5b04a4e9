SELECT ledger_id, count(held) AS entries, coalesce(sum(held), 0)::DECIMAL(28, 2) AS balance,
    coalesce(sum(held) FILTER (held > 0), 0)::DECIMAL(28, 2) AS income,
    coalesce(-sum(held) FILTER (held < 0), 0)::DECIMAL(28, 2) AS expense,
    '$' || balance AS balance_text, '$' || income AS income_text, '$' || expense AS expense_text
FROM (SELECT ledger_id, CASE WHEN deleted_by IS NULL THEN amount END AS held FROM $ledger_postings)
GROUP BY ledger_id
