"""Table maintenance: partition reloads, clustering and encryption key rotation."""
