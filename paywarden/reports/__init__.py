"""Read-only analyses of transactions, alerts and the archive."""
