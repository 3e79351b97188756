"""Column expressions for money, wall-clock time, user input parsing and reconciliation rules."""
