"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only their
documented columns and ignore any others, regardless of name. Empty input produces empty output.
Nothing else in the library imports this package.
"""
