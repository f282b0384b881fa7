"""Operators that prepare a text corpus and its embeddings for language model training.

Document tables have ``doc_id`` and ``text`` columns, and embedding tables have ``vec_id`` and ``embedding``
columns. Additional columns with any name are allowed. Null text is treated as empty, and empty input produces
empty output. Nothing else in the library depends on this package.
"""
