"""Schema-evolving ingestion of nested event feeds on Spark.

Landed files are routed to warehouse tables, read as JSON or CSV, flattened
and cleaned by a feed preset, checked against the target's columns, widened
with new columns and appended, with a load ledger and an audit trail.
Everything runs as DataFrame / SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
