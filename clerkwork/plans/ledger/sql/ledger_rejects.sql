SELECT event_id, ledger_id, txn_text, amount_text, reason FROM $ledger_postings WHERE reason IS NOT NULL
