"""Versioned output tables with atomic commits.

Each write goes to a new directory, `<table>/version=N`, and becomes visible only once its commit file exists in
`<table>/_commits`. Readers therefore never see a partial write, a job can read the table it is replacing, and
no data is ever overwritten or deleted. Each table supports only one writer at a time.

CSV, JSON and text tables are exports for readers that do not use the commit log. Their superseded and uncommitted
versions are archived in `<table>/_superseded`, which those readers skip, so they see each row only once.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clipyard.session import run_concurrently
from clipyard.sources.folders import Folder, new_shared_path
from clipyard.sources.formats import JSON_LINES, PARQUET, FileFormat
from clipyard.sources.merging import VERSION_COLUMN, MergeRule

_log = logging.getLogger(__name__)

_ARCHIVE_DIR = "_superseded"
_DEFAULT_LABEL = "unlabelled"

# Commit kinds: a full snapshot, appended rows, or a delta that must be applied with the table's own rule.
_WHOLE = "whole"
_ADDED = "added"
_CHANGES = "changes"


class _Commit(NamedTuple):
    number: str
    kind: str
    label: str


class Table:
    """A versioned table backed by a commit log.

    With `merge`, added rows are deltas that are merged by key on read, so a write costs only the size of the delta.
    After `compact_after` deltas, the table is compacted into a new snapshot to keep reads cheap. The merge rule
    is stored in the commit metadata, so a reader needs only the table path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        merge: MergeRule | None = None,
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._format = file_format
        self._partition_by = partition_by
        self._merge = merge
        self._rule = {"merge": asdict(merge)} if merge else {}
        self._is_export = file_format.name != PARQUET.name
        self._compact_after = compact_after
        self._notes = Folder(spark, f"{self.path}/_commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def labels(self) -> set[str]:
        """Return the labels of all labelled commits."""
        return {commit.label for commit in self._commits()} - {_DEFAULT_LABEL}

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return next((commit.label for commit in reversed(self._commits())), None)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write `df` as a new full snapshot and return it read back from storage."""
        version = self._write(df, _WHOLE, label)
        return self._load(df.schema, [self._folder_of(version)]).drop(VERSION_COLUMN)

    def add(self, df: DataFrame, label: str = "") -> None:
        """Append rows. The write is skipped if `label` is already committed, which makes replays idempotent."""
        commits = self._commits()
        if label and any(commit.label == label for commit in commits):
            return
        self._write(df, _CHANGES if self._rule else _ADDED, label)
        if (
            self._merge
            and len(_commits_since_last_snapshot(commits)) >= self._compact_after
        ):
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        active_commits = _commits_since_last_snapshot(self._commits())
        if not active_commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        metadata = json.loads(self._notes.read_text(".".join(active_commits[-1])))
        paths = [self._folder_of(commit.number) for commit in active_commits]
        if metadata.get("replaces_days"):
            paths = self._newest_days(paths)
        df = self._load(StructType.fromJson(metadata), paths)
        merge_rule = self._merge or (
            MergeRule(**metadata["merge"]) if "merge" in metadata else None
        )
        return (merge_rule.apply(df) if merge_rule else df).drop(VERSION_COLUMN)

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded versions, for use in retention cleanup."""
        commits = self._commits()
        superseded_commits = commits[
            : len(commits) - len(_commits_since_last_snapshot(commits))
        ]
        parent_dir = f"{self.path}/{_ARCHIVE_DIR}" if self._is_export else self.path
        return [
            f"{parent_dir}/{VERSION_COLUMN}={commit.number}"
            for commit in superseded_commits
        ]

    def _newest_days(self, version_paths: list[str]) -> list[str]:
        latest_partitions = {
            name: f"{version_path}/{name}"
            for version_path in version_paths
            for name in Folder(self.spark, version_path).names()
            if name.startswith("day=")
        }
        return list(latest_partitions.values()) or version_paths

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split(".", 2))
            for name in self._notes.names()
            if not name.startswith(".")
        ]

    def _folder_of(self, version: str) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def _write(self, df: DataFrame, kind: str, label: str) -> str:
        table_dir = Folder(self.spark, self.path)
        existing_dirs = [
            name for name in table_dir.names() if name.startswith(f"{VERSION_COLUMN}=")
        ]
        version = f"{int(existing_dirs[-1].partition('=')[2]) + 1 if existing_dirs else 1:09d}"
        writer = df.write.format(self._format.name).options(**self._format.options)
        writer.partitionBy(*self._partition_by).save(self._folder_of(version))
        metadata = json.dumps(df.schema.jsonValue() | self._rule)
        self._notes.write_text(
            ".".join(_Commit(version, kind, label or _DEFAULT_LABEL)), metadata
        )
        _log.info("wrote %s", self._folder_of(version))
        if self._is_export and existing_dirs:
            active_dirs = {
                f"{VERSION_COLUMN}={commit.number}"
                for commit in _commits_since_last_snapshot(self._commits())
            }
            for name in set(existing_dirs) - active_dirs:
                table_dir.move_into(name, _ARCHIVE_DIR)
        return version

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        versioned_schema = StructType(list(schema)).add(VERSION_COLUMN, "string")
        reader = self.spark.read.format(self._format.name).options(
            basePath=self.path, **self._format.options
        )
        return (
            reader.schema(versioned_schema)
            .load(paths)
            .select([f"`{name}`" for name in versioned_schema.names])
        )


class DailyPartitionedTable(Table):
    """A table partitioned by `day`, where each write replaces the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, partition_by=["day"])
        self._rule = {"replaces_days": True}


class Outputs:
    """The directory holding a job's output tables. Defaults to a new directory under the shared root."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_shared_path(spark, "output")

    def path_of(self, name: str) -> str:
        """Return the path of a table or subdirectory."""
        return f"{self.path}/{name}"

    def table(
        self, name: str, file_format: FileFormat = PARQUET, **table_options
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path_of(name), file_format, **table_options)

    def publish(
        self,
        name: str,
        df: DataFrame,
        reports: Mapping[str, DataFrame] | None = None,
        **side_tables: DataFrame,
    ) -> DataFrame:
        """Replace a Parquet table and any side tables and reports concurrently; return the main table as stored."""
        tables = {name: df, **side_tables}
        writes = [
            partial(self.table(table_name).replace, table_df)
            for table_name, table_df in tables.items()
        ]
        writes += [partial(self.report, *report) for report in (reports or {}).items()]
        return run_concurrently(self.spark, *writes)[0]

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Replace a small, human-readable JSON report and return it as stored."""
        return self.table(name, JSON_LINES).replace(metrics_df)


def _commits_since_last_snapshot(commits: list[_Commit]) -> list[_Commit]:
    snapshot_index = max(
        (index for index, commit in enumerate(commits) if commit.kind == _WHOLE),
        default=0,
    )
    return commits[snapshot_index:]
