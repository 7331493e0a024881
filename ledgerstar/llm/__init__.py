"""Operators that prepare large text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them with production parameters to a folder of
tables. Nothing outside this subpackage depends on it.
"""
