"""Storage layer: Parquet tables with atomic commits, and the cluster's shared scratch folder."""
