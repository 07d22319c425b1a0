"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface, and the query that
applies it to a folder of Parquet tables. Text is always taken whole; a null
text counts as empty.
"""
