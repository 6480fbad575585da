"""Reusable DataFrame operators: dedupe, lookups, global ranking, intervals, checks."""
