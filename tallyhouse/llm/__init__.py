"""Corpus preprocessing for language model training, from web archives to packed sequences.

Operators take documents with `doc_id` and `text` columns. Unless documented otherwise, null text
is treated as an empty string, rows with a null or duplicate `doc_id` are processed normally, extra
columns have no effect regardless of their names, and empty input produces empty output.
"""
