"""Test directory listing through Spark's file system API."""

from __future__ import annotations

from unittest.mock import patch

from clipyard.sources.folders import Folder


def test_listing_returns_file_names_verbatim(spark, tmp_path):
    assert (
        Folder(spark, tmp_path).names()
        == Folder(spark, tmp_path / "missing").names()
        == []
    )
    names = ["version=1", "_notes", ".draft", "a, b [1]", "100%20", "a#b?c"]
    for name in names:
        (tmp_path / name).touch()
    assert Folder(spark, tmp_path).names() == sorted(names)


def test_listing_large_directory_makes_few_py4j_calls(spark, tmp_path):
    for i in range(2000):
        (tmp_path / str(i)).touch()
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as send_spy:
        assert len(Folder(spark, tmp_path).names()) == 2000
    # Py4J method calls start with "c". Other commands mostly release objects and depend on Python's GC timing.
    assert (
        0 < sum(call.args[0].startswith("c") for call in send_spy.call_args_list) < 20
    )
