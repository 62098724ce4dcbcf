"""Corpus preprocessing for language model training: filtering, deduplication, tokenisation and sharding.

Operators take a DataFrame of documents with a ``text`` column and, where a row identifier is
needed, an integer ``doc_id``. Null text is treated as an empty string. Operators that add
columns overwrite input columns with the same names and leave all others unchanged.
"""
