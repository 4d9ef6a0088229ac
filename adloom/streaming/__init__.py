"""Structured Streaming jobs.

Each job processes the data that has arrived since its checkpoint and then returns, so it can run on any
schedule. Late data must never be dropped, which rules out watermarks. State is therefore kept in
Parquet, where a batch reads only the data it affects, rather than in an unbounded state store.
Spark may replay the last batch after a restart, so all batch processing is idempotent.
"""
