WITH amounts AS (SELECT DISTINCT ledger_id, amount FROM $ledger_postings WHERE amount IS NOT NULL)
SELECT ledger_id, target,
    (target = 0 AND ledger_id NOT IN (SELECT ledger_id FROM amounts)) OR EXISTS (
        FROM amounts a JOIN amounts b ON b.ledger_id = a.ledger_id AND b.amount = q.target - a.amount
        WHERE a.ledger_id = q.ledger_id AND a.amount <> b.amount
    ) AS has_pair
FROM (SELECT DISTINCT ledger_id, unnest([0, 100]) AS target FROM ledger_events) q
