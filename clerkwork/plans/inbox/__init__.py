"""Processing of form submissions: contact messages and number lists."""
