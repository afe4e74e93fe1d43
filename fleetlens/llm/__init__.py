"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns) or pages. Nothing else in the library
imports this package.
"""
