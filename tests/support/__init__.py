"""Test helpers: synthetic tables, pure-Python reference implementations and result comparisons."""
