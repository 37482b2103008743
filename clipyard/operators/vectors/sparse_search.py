"""Top-k search over sparse vectors, such as video terms or tags, without an all-pairs comparison."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.reuse import project_once
from clipyard.operators.ranking import top_per_group
from clipyard.operators.vectors.audit import Goal, calibrate_search_effort
from clipyard.operators.vectors.scoring import Ranking, sparse_dot
from clipyard.operators.vectors.search import exact_search, search_cells
from clipyard.sources.folders import materialize


def sparse_entry(feature: Column, weight: Column) -> Column:
    """Build one sparse vector element as a struct of the weight and the hashed feature."""
    return F.struct(
        weight.cast("double").alias("weight"), F.xxhash64(feature).alias("feature")
    )


def build_sparse_vectors(entries: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate rows of `id`, `feature` and positive `weight` into one `vector` per id, sorted by descending weight.

    Features are hashed to 64 bits. Any `aggregates` are computed per id and added as columns named by their keywords.
    """
    entry = sparse_entry(F.col("feature"), F.col("weight"))
    columns = {"vector": F.sort_array(F.collect_list(entry), asc=False), **aggregates}
    return entries.groupBy("id").agg(
        *[column.alias(name) for name, column in columns.items()]
    )


def rescale_vectors(vectors: DataFrame, divisor: Column) -> DataFrame:
    """Divide every weight of each sparse vector by `divisor`, an expression evaluated per row."""
    rescaled = F.transform(
        "vector",
        lambda entry: entry.withField("weight", entry["weight"] / F.col("_divisor")),
    )
    return vectors.select("*", project_once(_divisor=divisor)).select(
        "id", rescaled.alias("vector")
    )


def search_sparse_vectors(
    queries: DataFrame,
    items: DataFrame,
    limit: int,
    quality: Goal,
    excluded: DataFrame | None = None,
    skip_self: bool = False,
    probes: int = 3,
    depth: int = 128,
) -> DataFrame:
    """Return each query's top items by positive dot product, approximated to the quality target. Scores are exact.

    A feature's champion list holds the `depth` items with the highest weight for it, or with the highest `appeal`
    if the items have that column. A query is scored against the champion lists of its `probes` highest-weighted
    features, so the cost per query doesn't grow with the catalogue, even for a tag on a third of all items.

    `probes` and `depth` are initial values. They are doubled until a sample of queries with known exact results
    meets the target, at most until the search covers every item that shares a feature with the query.
    """
    ranking = Ranking(limit, sparse_dot, above=0.0, skip_self=skip_self)
    get_champion_lists = cache(
        lambda effort: _build_champion_lists(items, depth * effort)
    )

    def search_approx(query_df: DataFrame, effort: int) -> DataFrame:
        cells = F.explode(F.slice("vector", 1, probes * effort)["feature"]).alias(
            "cell"
        )
        return search_cells(
            query_df.select("*", cells), get_champion_lists(effort), ranking, excluded
        )

    def search_exact(query_df: DataFrame) -> DataFrame:
        return exact_search(query_df, items, ranking, excluded)

    # A sample cannot guarantee exact results for every query, so a target of 1 requires an all-pairs search.
    return (
        search_exact(queries)
        if quality.target >= 1
        else search_approx(
            queries,
            calibrate_search_effort(quality, queries, search_approx, search_exact),
        )
    )


def _build_champion_lists(items: DataFrame, depth: int) -> DataFrame:
    sort_column = "appeal" if "appeal" in items.columns else "weight"
    postings = items.select("*", F.inline("vector")).select(
        F.col("feature").alias("cell"), "id", sort_column
    )
    top_postings = materialize(
        top_per_group(postings, ["cell"], [F.desc(sort_column), "id"], depth).select(
            "cell", "id"
        )
    )
    return top_postings.join(items.select("id", "vector"), "id")
