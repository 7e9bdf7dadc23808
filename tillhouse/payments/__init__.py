"""Card payments: gateway file ingestion, the collections fact table, and reconciliation with orders."""
