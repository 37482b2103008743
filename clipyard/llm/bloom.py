"""A counting Bloom filter implemented with Spark built-ins, used to avoid shuffling most rows.

The counters are distributed and scale with the input. Each is reduced to one bit indicating whether it reached a
threshold, and the resulting bitmaps are folded to a bounded size before being broadcast.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.frames import checkpoint_and_free_shuffle

MAX_FILTER_MB = 256

# All bits for a key fall in one page, the size of a Spark bitmap, so each row needs a single lookup.
_PAGE_BITS = 32768
# These give a false positive rate of about 1 in 270, unless the filter is folded to fit the size limit.
_PROBES, _COUNTERS_PER_ROW = 2, 32


@dataclass(frozen=True)
class BloomFilter:
    """Approximate set of the values in column `key` that reach a minimum count. May include false positives."""

    key: str
    page: Column
    bitmaps: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, min_count: int = 1, max_mb: float = MAX_FILTER_MB
    ) -> BloomFilter:
        """Build a filter of the keys that occur in at least `min_count` rows. Counters are pre-aggregated map-side."""
        counter_pages = max(1, math.ceil(df.count() * _COUNTERS_PER_ROW / _PAGE_BITS))
        filter_pages = max(1, min(counter_pages, int(max_mb * 2**23 / _PAGE_BITS)))
        page = F.pmod(F.xxhash64(key), F.lit(counter_pages))
        bits_df = df.select(
            page.alias("page"), F.explode(F.array(*_bit_positions(key))).alias("bit")
        )
        if min_count > 1:
            bits_df = (
                bits_df.groupBy("page", "bit")
                .count()
                .filter(F.col("count") >= min_count)
            )
        bits_by_page = bits_df.groupBy((F.col("page") % filter_pages).alias("page"))
        return cls(
            key,
            page % filter_pages,
            checkpoint_and_free_shuffle(
                bits_by_page.agg(F.bitmap_construct_agg("bit").alias("bitmap"))
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key might be in the filter and rows whose key definitely is not."""
        probed_df = df.withColumn("page", self.page).join(
            F.broadcast(self.bitmaps), "page", "left"
        )
        might_contain = F.coalesce(
            reduce(operator.and_, map(_is_bit_set, _bit_positions(self.key))),
            F.lit(False),
        )
        return probed_df.filter(might_contain).select(df.columns), probed_df.filter(
            ~might_contain
        ).select(df.columns)


def bloom_join(
    large_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `doc_id` to a materialized table that matches a minority of rows, shuffling only candidate matches.

    `lookup_df` grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the document text.
    """
    candidates_df, unmatched_df = BloomFilter.of(lookup_df, "doc_id").split(large_df)
    joined_df = candidates_df.join(lookup_df.hint("shuffle_hash"), "doc_id", how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def _bit_positions(key: str) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(_PAGE_BITS))
        for probe in range(_PROBES)
    ]


def _is_bit_set(bit: Column) -> Column:
    byte = F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, 1)
    return (
        F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    )
