"""Operators for preparing text corpora: filtering, deduplication, mixing, tokenizing and packing.

Each module holds one operator: a function from DataFrames to a DataFrame, and one that applies
it to a folder of tables.
"""
