"""Operators that turn a crawled corpus into language-model training data.

Every module holds one operator over DataFrames; ``jobs`` applies each to the
whole tables of a location.  Nothing outside this package imports it.
"""
