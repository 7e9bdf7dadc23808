"""Sales reports by store and by product. Amounts are never summed across currencies."""
