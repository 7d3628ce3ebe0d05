"""Operators that prepare text collections for training language models.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to a folder of landed tables. Nothing outside this package imports it.
"""
