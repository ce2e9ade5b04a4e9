-- Each event once, with why it is rejected, its accepted amount, and the remove that deletes it.
WITH checked AS (
    SELECT DISTINCT *, regexp_replace(amount_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS typed,
        CASE
            WHEN event_kind <> 'add' THEN NULL
            WHEN regexp_full_match(coalesce(txn_text, ''), '[\s\v\x85\pZ]*') THEN 'blank_text'
            WHEN coalesce(typed, '') = '' THEN 'blank_amount'
            WHEN NOT regexp_full_match(typed, '[+-]?[0-9]{1,12}(\.[0-9]{1,2})?') THEN 'bad_amount'
        END AS reason,
        CASE WHEN event_kind = 'add' AND reason IS NULL THEN try_cast(typed AS DECIMAL(28, 2)) END AS amount
    FROM ledger_events
)
SELECT *, (
    SELECT first(r.event_id ORDER BY r.event_time, r.event_id) FROM ledger_events r
    WHERE r.event_kind = 'remove' AND r.ledger_id = a.ledger_id AND r.txn_id = a.txn_id
        AND (r.event_time > a.event_time OR (r.event_time = a.event_time AND r.event_id > a.event_id))
) AS deleted_by
FROM checked a
