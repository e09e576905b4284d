"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames with its ready-to-run query;
the rest of the library does not import this package.
"""
