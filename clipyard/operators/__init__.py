"""Storage-agnostic transformations and models that operate on DataFrames."""
