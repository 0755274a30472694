"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, where it has
one, the ready-to-run query over a folder of corpus tables.
"""
