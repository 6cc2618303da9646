"""Incrementally update a warehouse from change feeds and new rows, without a full reload."""
