"""Operators that turn a text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise, null
text is treated as empty, texts are never truncated, extra columns are ignored regardless of their
names, and empty input produces empty output. Each text is loaded in full by a single task, so
worker memory must be several times the size of the largest text.
"""
