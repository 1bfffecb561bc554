"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of Parquet tables. Nothing else in the library imports this package.
"""
