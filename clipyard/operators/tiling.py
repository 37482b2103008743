"""Partition many-to-many joins into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.session import run_concurrently, task_count
from clipyard.sources.folders import materialize

TILE_KEYS = ["cell", "tile_row", "tile_column"]


class Tiling:
    """Grid partitioning for joining two DataFrames that each have an `id` column.

    Each matching pair of rows lands in exactly one tile, and a tile holds at most about `height` left rows and
    `width` right rows. `left` and `right` are the inputs with each row replicated to every tile it belongs to.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        with_grid: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._with_grid = with_grid
        self.left = self._placed(
            left, _hash_bucket("_rows", "id"), _explode_buckets("_columns")
        )
        self.right = self._placed(
            right, _explode_buckets("_rows"), _hash_bucket("_columns", "id")
        )

    @classmethod
    def by_cell(
        cls, left: DataFrame, right: DataFrame, height: int, width: int
    ) -> Tiling:
        """Tile a join on `cell`, so that a skewed key is split across many tasks instead of one large task.

        Rows whose cell is missing from the other side have no match and are dropped.
        """
        combined = left.select("cell", F.lit(True).alias("is_left")).union(
            right.select("cell", F.lit(False))
        )
        grids = combined.groupBy("cell").agg(
            F.ceil(F.count_if("is_left") / height).alias("_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / width).alias("_columns"),
        )
        non_empty_grids = materialize(
            grids.filter((F.col("_rows") > 0) & (F.col("_columns") > 0))
        )
        return cls(left, right, lambda df: df.join(non_empty_grids, "cell"))

    @classmethod
    def as_one_cell(
        cls, left: DataFrame, right: DataFrame, height: int, width: int
    ) -> Tiling:
        """Tile a cross join by assigning all rows to the same cell."""
        left_count, right_count = run_concurrently(
            left.sparkSession, left.count, right.count
        )
        grid = {
            "cell": F.lit(0),
            "_rows": F.lit(left_count // height + 1),
            "_columns": F.lit(right_count // width + 1),
        }
        return cls(left, right, lambda df: df.withColumns(grid))

    def place_pairs(self, pairs: DataFrame, left_id: str, right_id: str) -> DataFrame:
        """Assign each pair of ids to the tile that holds both rows. Pairs need a `cell` column if tiled by cell."""
        return self._placed(
            pairs, _hash_bucket("_rows", left_id), _hash_bucket("_columns", right_id)
        )

    def _placed(
        self, df: DataFrame, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        tile_coords = [tile_row.alias("tile_row"), tile_column.alias("tile_column")]
        return self._with_grid(df).select("*", *tile_coords).drop("_rows", "_columns")


def count_shared_cells(
    left: DataFrame, right: DataFrame, tile_size: int = 256
) -> DataFrame:
    """Count the cells that each left `id` and right `other_id` have in common, as `shared`.

    Matches are partially aggregated in the task that joins their tile, so only the counts are shuffled.
    """
    tiling = Tiling.by_cell(left, right, tile_size, tile_size)
    num_partitions = task_count(left.sparkSession)
    right_tiles = tiling.right.withColumnRenamed("id", "other_id")
    matches = tiling.left.repartition(num_partitions, *TILE_KEYS).join(
        right_tiles.repartition(num_partitions, *TILE_KEYS), TILE_KEYS
    )
    return matches.groupBy("id", "other_id").agg(F.count("*").alias("shared"))


def _hash_bucket(bucket_count_column: str, id_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column), F.col(bucket_count_column))


def _explode_buckets(bucket_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(bucket_count_column) - 1))
