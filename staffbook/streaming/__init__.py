"""Structured Streaming forms of the maintenance jobs (history, dismissals, ledger)."""
