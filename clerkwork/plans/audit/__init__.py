"""Access audits: reconcile security reports with user records and report on folder ACLs."""
