"""Structured Streaming versions of the ingest and scoring jobs.

Every stream keeps a checkpoint, and its ``foreachBatch`` sink is keyed by the
batch id, so a batch that is processed again after a restart rewrites the same
result instead of adding rows.
"""
