"""Transformations from DataFrames to DataFrames, for use with ``DataFrame.transform``."""
