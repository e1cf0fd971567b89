"""Operators over DataFrames, paths and the catalog."""
