"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null
text is treated as empty, invalid UTF-8 bytes as U+FFFD, and extra columns are ignored regardless of
their names. Each input row produces its own result, so duplicate rows and null IDs are preserved, and
empty input produces empty output.
"""
