"""Sinks: catalog warehouse tables, the load ledger and the audit trail."""
