"""Publish decrypted tables to the analyst-facing warehouse and enforce data retention."""
