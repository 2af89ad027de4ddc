"""Column expressions used on both sides of the reconciliation."""
