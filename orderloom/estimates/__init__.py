"""Approximate queries using sketches and samples, for tables too large for routine exact counts."""
