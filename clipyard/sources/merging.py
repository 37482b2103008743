"""Merge rules that resolve a stored table's appended changes into its current rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.ranking import first_per_key

# Column identifying the table version that wrote each row.
VERSION_COLUMN = "version"


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same key. It is serializable so that it can be stored with its table.

    If `aggregates` is set, each listed column is aggregated with the named function, such as sum or max. Otherwise
    rows are deduplicated by keeping the one with the highest `latest_by` values, with nulls ranked lowest. Merged
    rows that fail the SQL predicate `keep` are dropped.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = (VERSION_COLUMN,)
    earliest_by: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)
    keep: str = "true"

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the current row per key. `earliest_by` (ascending) takes precedence over `latest_by` (descending)."""
        if self.aggregates:
            agg_exprs = [
                F.call_function(function, name).alias(name)
                for name, function in self.aggregates.items()
            ]
            return df.groupBy(*self.keys).agg(*agg_exprs).filter(self.keep)
        return first_per_key(
            df, self.keys, [*self.earliest_by, *map(F.desc, self.latest_by)]
        ).filter(self.keep)
