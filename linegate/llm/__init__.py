"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder. Nothing outside this package imports it.
"""
