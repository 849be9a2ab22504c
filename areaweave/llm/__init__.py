"""Operators that prepare text corpora for language-model training.

Each module holds one operator over Spark DataFrames; ``queries`` applies them to
the tables of a corpus folder (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
