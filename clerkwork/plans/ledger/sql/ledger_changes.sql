-- What each event does to its ledger.
WITH postings AS $ledger_postings,
effects AS (
    SELECT event_id, 1 AS direction, amount FROM postings WHERE amount IS NOT NULL
    UNION ALL SELECT deleted_by, -1, amount FROM postings WHERE amount IS NOT NULL
)
SELECT event_id, ledger_id, event_time, p.amount IS NOT NULL OR event_kind = 'remove' AS shown,
    count(*) FILTER (direction = 1) AS inserted, count(*) FILTER (direction = -1) AS deleted,
    coalesce(sum(direction * e.amount) FILTER (e.amount > 0), 0) AS earned,
    coalesce(sum(-direction * e.amount) FILTER (e.amount < 0), 0) AS spent
FROM postings p LEFT JOIN effects e USING (event_id)
GROUP BY ALL
