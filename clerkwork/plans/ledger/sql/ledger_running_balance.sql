SELECT event_id, ledger_id, event_time, (sum(earned - spent) OVER so_far)::DECIMAL(28, 2) AS balance,
    (sum(earned) OVER so_far)::DECIMAL(28, 2) AS income, (sum(spent) OVER so_far)::DECIMAL(28, 2) AS expense
FROM $ledger_changes WHERE shown
WINDOW so_far AS (PARTITION BY ledger_id ORDER BY event_time, event_id)
