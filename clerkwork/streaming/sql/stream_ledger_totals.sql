SELECT ledger_id, entries, balance, income, expense FROM $ledger_totals
