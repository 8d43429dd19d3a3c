"""Reusable DataFrame operators: integrity checks, leaders, renumbering."""
