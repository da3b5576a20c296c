"""Operators for preparing text corpora: deduplication, filtering, mixing, tokens and chat text.

Nothing else in the library imports this subpackage. Each module holds one
operator with a general interface over any table with an id and a text column;
`jobs.py` applies them to the tables `documents`, `labels` and `conversations`.
"""
