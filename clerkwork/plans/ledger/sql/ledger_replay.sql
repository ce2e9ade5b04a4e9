SELECT event_id, ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY event_time, event_id) AS entry_no,
    txn_id, txn_text, amount, if(amount < 0, '-', '+') AS sign, if(amount < 0, 'minus', 'plus') AS style,
    abs(amount) AS abs_amount
FROM $ledger_postings WHERE amount IS NOT NULL AND deleted_by IS NULL
