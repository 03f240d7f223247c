"""Skew-resistant query patterns: sliced windows, checked lookups and exact quantiles."""
