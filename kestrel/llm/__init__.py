"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame in, DataFrame out; ``jobs`` wires
them to a folder of Parquet tables.
"""
