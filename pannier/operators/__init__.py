"""Transformations from DataFrames and baskets to DataFrames, independent of tables and paths."""
