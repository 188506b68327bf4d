"""Reusable DataFrame operators: top-1 per key, skew-aware joins, integrity checks,
instalment allocation."""
