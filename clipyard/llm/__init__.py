"""LLM training data preparation: scoring, filtering, deduplication, mixing and packing.

Each operator has its own module and accepts any DataFrame with the required columns. `queries` applies the operators
to a directory of tables. Nothing else in the library depends on this subpackage.
"""
