"""Readers with declared schemas and idempotent table sinks."""
