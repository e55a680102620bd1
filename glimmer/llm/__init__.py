"""Preparing text corpora for language-model training.

Each module holds one operator and, at its end, the query that applies it to
the corpus tables.  Nothing outside this package imports it.
"""
