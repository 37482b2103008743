"""Pre-filter the few rows that a join could affect, so that the rest can skip the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.operators.upserts import union_all
from clipyard.sources.folders import materialize

# The bitmap size in 64-bit words (2 MB), regardless of how many values it holds.
_BITMAP_WORDS = 2**18


class BitmapFilter:
    """Single-hash Bloom filter that matches rows containing any of the values given for their columns.

    Pass each column's values as a single-column DataFrame. Null counts as a value. The false positive rate is about
    1% per column at 170,000 values. Rows with equal values in the named columns land on the same side of a split.
    """

    def __init__(self, **values_by_column: DataFrame) -> None:
        mask_dfs = [
            df.select(*_word_index_and_mask(name, df[0])).toDF("_word", "bit")
            for name, df in values_by_column.items()
        ]
        self._columns = list(values_by_column)
        self._words = materialize(
            union_all(mask_dfs).groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows that definitely contain none of the values and rows that may contain one."""
        flagged_df = df.withColumn("_caught", F.lit(False))
        for name in self._columns:
            word_index, bit_mask = _word_index_and_mask(name, F.col(name))
            is_candidate = F.col("_caught") | (
                F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
            )
            joined_df = flagged_df.join(
                F.broadcast(self._words), word_index == F.col("_word"), "left"
            )
            flagged_df = joined_df.select(*df.columns, is_candidate.alias("_caught"))
        return flagged_df.filter(~F.col("_caught")).drop("_caught"), flagged_df.filter(
            "_caught"
        ).drop("_caught")


def _word_index_and_mask(column: str, value: Column) -> tuple[Column, Column]:
    """Return a value's word index in the bitmap and a mask with only its bit set."""
    hash_value = F.xxhash64(F.lit(column), value)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(hash_value, 58).cast("int"),
    )
    return hash_value.bitwiseAND(_BITMAP_WORDS - 1), bit_mask
