"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from targetrank.operators import ordering
from targetrank.session import build_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import read_table, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tiny, tmp_path_factory) -> str:
    """Return a source directory containing the tiny sample tables plus the edge-case rows."""
    tables = {
        name: read_table(tiny, name) + rows for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_source(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture
def source(spark, tmp_path_factory):
    """Return a factory that writes each table's rows to a new source directory."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, which are unset after the test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def large_groups(settings, monkeypatch):
    """Lower the per-task row limit so that small groups exercise the large-group code path."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 10)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
