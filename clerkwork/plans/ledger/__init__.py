"""Expense ledgers, rebuilt by replaying user-submitted add and remove events."""
