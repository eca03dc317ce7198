"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text``. Other columns may have any name: operators that return the
documents pass them through, unless an output column of the same name overwrites them. Where row identity matters,
rows with the same id and text are *duplicates* of one document, and a null id is treated like any other id.

Nothing else in the library imports this package.
"""
