"""Reusable, skew-tolerant DataFrame transformations. None needs all rows of a key in one task."""
