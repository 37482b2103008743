"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from clipyard.session import build_session
from clipyard.sources.folders import Folder
from tests import awkward_site
from tests.support import write_site


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour UTC offset, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session(os.environ.get("TEST_SPARK_MASTER", "local[*]"), settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the medium-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the largest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a small dataset of edge cases and return its path."""
    return write_site(tmp_path_factory.mktemp("awkward"), **awkward_site.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write a dataset of empty tables and return its path."""
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Return the path to the dataset selected by indirect parametrization: sample, large, awkward or empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def site(spark, tmp_path_factory):
    """Return a factory that writes the given rows as site tables and returns their directory."""
    return lambda **tables: write_site(tmp_path_factory.mktemp("site"), **tables)


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects a failure into the n-th commit to a table and expects the job to raise.

    The failure occurs after the data files are written but before the commit is recorded.
    """

    @contextmanager
    def inject_commit_failure(table: str, write: int = 1):
        original_write_text = Folder.write_text
        attempts = itertools.count(1)

        def failing_write_text(folder, name, text):
            if folder.path.endswith(f"/{table}/_commits") and next(attempts) == write:
                raise OSError("stopped by the test")
            original_write_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "write_text", failing_write_text)
            yield

    return inject_commit_failure


@pytest.fixture
def output_dir(tmp_path):
    """Return a fresh path for a job's output tables."""
    return str(tmp_path / "output")
