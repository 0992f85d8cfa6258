"""Structured Streaming jobs that incrementally update persisted tables.

Backfilled records can arrive days late, so none of these jobs drops late data.
"""
