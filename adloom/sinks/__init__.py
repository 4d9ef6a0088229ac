"""Data writers. Each documents the state left by an interrupted run and is safe to rerun.

Each dataset is expected to have a single writer at a time.
"""
