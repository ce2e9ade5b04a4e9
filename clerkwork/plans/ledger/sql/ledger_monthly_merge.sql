SELECT ledger_id, month, sum(c.inserted)::BIGINT AS inserted, sum(c.deleted)::BIGINT AS deleted,
    (sum(sum(c.inserted - c.deleted)) OVER so_far)::BIGINT AS entries,
    (sum(sum(earned - spent)) OVER so_far)::DECIMAL(28, 2) AS balance
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month FROM $ledger_changes) c
GROUP BY ledger_id, month
WINDOW so_far AS (PARTITION BY ledger_id ORDER BY month)
