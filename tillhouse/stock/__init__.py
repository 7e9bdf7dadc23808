"""The stock movement fact table, the balances derived from it, and the unit costs used to value sales."""
