"""Incremental sync that merges delivered snapshots into the store, and its audit records."""
