"""Reusable DataFrame operators: relational steps, ids, ranking, sequences."""
