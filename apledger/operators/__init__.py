"""DataFrame operators: scope filters, merges, spend classification, workflow attribution, the ledger."""
