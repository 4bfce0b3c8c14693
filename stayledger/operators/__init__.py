"""Transformations from DataFrames to DataFrames or table changes, independent of input and output paths."""
