"""Reusable DataFrame operators: first row per key, key conflicts, reference flags, top-k, rule checks."""
