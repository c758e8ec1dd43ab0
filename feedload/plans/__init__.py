"""Plans: reports, monitoring, schema evolution, loading, ledger and audit."""
