"""Operators that prepare text corpora and web pages for language-model training.

Each module holds one operator with its own interface on DataFrames, and the job that
applies it to a data folder. Common rules: columns are picked by name into internal
ones, so extra columns never clash; a NULL text counts as empty; an empty table gives an
empty result.
"""
