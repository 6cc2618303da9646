"""Continuous loads and monitors built on Structured Streaming.

Each job takes streaming DataFrames and a warehouse and returns the running query. Duplicate ids
must be detected however late they arrive, which rules out watermarks. Job state is therefore kept
in warehouse tables rather than a state store, so joins against it can be broadcast or split.
"""
