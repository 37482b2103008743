"""Batch vector operations: search, clustering, dimensionality reduction and embedding.

Spark partitions, shuffles and ranks the rows; within a task, numpy multiplies one bounded block at a time.

Vector DataFrames have the columns `id` and `vector`, where a dense vector is either an array of numbers or packed
binary (see `packing`). Searches return `query_id`, `position`, `item_id` and `score`, ranked by the score rounded
to six decimals, with ties broken by `item_id`.
"""
