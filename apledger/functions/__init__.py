"""Column expressions used across the ledger."""
