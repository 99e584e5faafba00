"""Skew-resistant joins, per-key selection and running aggregates."""
