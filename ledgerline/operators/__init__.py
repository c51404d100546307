"""Reusable DataFrame operators: hot-key-safe running ledgers, exact ranks, keyed merges."""
