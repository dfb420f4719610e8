"""Structured Streaming queries that incrementally update stored tables.

Each ``start_*`` function takes streaming DataFrames and an output directory, and returns the running query. By
default the query processes the available input and stops; pass ``every="1 minute"`` to keep it running. When
restarted on the same directory, it resumes from its checkpoint with exactly-once semantics.
"""
