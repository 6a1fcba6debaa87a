"""Batch transformations. Most take DataFrames and return a DataFrame; load and maintenance operators take tables."""
