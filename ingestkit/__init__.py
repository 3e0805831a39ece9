"""Manifest-driven ingestion of submitted data files into trustworthy tables, on Spark.

Operators take and return DataFrames: they pick pending files from a
manifest, set aside missing and malformed files, check rows against
declarative field and uniqueness rules, cast accepted rows to a target
schema, apply corrections and deletions to a versioned ledger, and report
error counts, control totals and one outcome per file.
"""
