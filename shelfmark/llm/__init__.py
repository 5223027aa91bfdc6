"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. It has two kinds of operators:

- Row-level operators return a ``Column``, so they work on any table without affecting its other
  columns.
- Corpus-level operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They
  ignore all other columns, regardless of name.

All operators treat null text as empty, allow null or duplicate ids, and process texts without
truncation.
"""
