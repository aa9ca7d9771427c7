"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of Parquet tables.  Nothing else in the package imports this one.
"""
