"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators process full texts, return
one row per input row, and ignore other columns regardless of their names. Each operator's docstring
describes how it handles nulls, ties and duplicate rows.
"""
