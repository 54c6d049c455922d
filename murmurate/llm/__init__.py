"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames or
columns; ``jobs`` applies them to the shared tables.
"""
