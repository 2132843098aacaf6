"""Structured Streaming jobs over arriving billing rows.

Each job reads its source as a file stream, keeps its progress in a
checkpoint folder, and writes through a sink that is exactly-once across
restarts: Spark's file sink for appended rows, or idempotent merges into a
stored table from ``foreachBatch``.
"""
