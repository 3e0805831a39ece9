"""Structured Streaming versions of the statement validation and feed jobs."""
