"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator, and `jobs` applies them to the tables in a data directory.
Documents are rows with an integer `doc_id` and a `text`. An operator that adds a column overwrites any column
of the same name and leaves the rest unchanged. Nothing else in the library depends on this package.
"""
