"""Tests for table storage and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clipyard.sources.folders import Folder, materialize, shared_root
from clipyard.sources.formats import JSON_LINES
from clipyard.sources.merging import MergeRule
from clipyard.sources.tables import DailyPartitionedTable, Outputs, Table
from tests.support import list_output_files, collect_sorted_tuples


def test_replace_is_atomic_and_retains_old_files(spark, output_dir, stopping_at):
    table = Outputs(spark, output_dir).table("numbers")
    with stopping_at("numbers"):
        table.replace(spark.range(9))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.replace(spark.range(2))
    with stopping_at("numbers"):
        table.replace(spark.range(9))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]

    files_before = set(list_output_files(output_dir, "numbers"))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(table.read()) == [
        (10,),
        (11,),
    ] and collect_sorted_tuples(first_snapshot) == [(0,), (1,)]
    assert (
        files_before < set(list_output_files(output_dir, "numbers"))
        and len(table.superseded_folders()) == 1
    )


def test_labeled_append_is_idempotent_after_compaction(spark, output_dir):
    table = Outputs(spark, output_dir).table(
        "total", merge=MergeRule([], aggregates={"id": "sum"}), compact_after=2
    )
    for batch_id in (1, 2, 2, 3, 4, 1):
        table.add(spark.range(batch_id, batch_id + 1), f"step.{batch_id}")
    assert collect_sorted_tuples(table.read()) == [(10,)]
    assert len(table.superseded_folders()) == 3


def test_reader_does_not_need_to_specify_merge_rule(spark, output_dir):
    store = Outputs(spark, output_dir)
    table = store.table("numbers", merge=MergeRule(["id"], keep="value > 0"))
    for start_id, value in ((0, 5), (1, 7), (2, 0)):
        table.add(spark.range(start_id, 3).withColumn("value", F.lit(value)))
    assert collect_sorted_tuples(store.table("numbers").read()) == [(0, 5), (1, 7)]


def test_direct_read_of_export_returns_each_current_row_once(
    spark, output_dir, stopping_at
):
    table = Outputs(spark, output_dir).table("numbers", JSON_LINES)
    table.replace(spark.range(5))
    with stopping_at("numbers"):
        table.replace(spark.range(9))
    table.replace(spark.range(2))
    table.add(spark.range(7, 8))
    assert (
        collect_sorted_tuples(spark.read.json(table.path), "id")
        == collect_sorted_tuples(table.read())
        == [(0,), (1,), (7,)]
    )
    assert spark.read.json(table.superseded_folders()).count() == 5


def test_add_overwrites_only_matching_daily_partitions(spark, output_dir):
    def make_daily_df(*rows):
        return spark.createDataFrame(
            [(date(2024, 1, day), value) for day, value in rows],
            "day date, value string",
        )

    table = DailyPartitionedTable(spark, output_dir)
    for df in (
        make_daily_df((1, "a"), (2, "b"), (2, "c")),
        make_daily_df((2, "d"), (3, "e")),
        make_daily_df(),
    ):
        table.add(df)
    assert collect_sorted_tuples(
        Table(spark, output_dir).read()
    ) == collect_sorted_tuples(make_daily_df((1, "a"), (2, "d"), (3, "e")))


def test_materialize_writes_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_existing_directory_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_until_exit()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs://shared/"
    assert shared_root(cluster_session) == "hdfs://shared"
