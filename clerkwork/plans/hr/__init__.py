"""Reports and checks over the HR and payroll warehouse."""
