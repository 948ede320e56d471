"""Tests for tables with many datasets: file count scales with data size, and per-dataset reads and updates still work."""

import random
from pathlib import Path
from targetrank.schemas import constant_table
from targetrank.store import Store
from tests.support import collect_sorted
from tests.test_tables import make_evidence, list_version_partitions


def test_pooled_datasets_share_files_and_can_be_replaced_individually(spark, output):
    store = Store(spark, None, output)
    table_name = "differential_expression"
    rows = [(f"d{i}", 0.0) for i in range(150)]
    store.upsert(table_name, make_evidence(spark, *rows))
    assert len(list(Path(output).rglob("*.parquet"))) <= 8
    store.upsert(
        table_name,
        make_evidence(spark, ("d0", 1)),
        cleared=make_evidence(spark, ("d1", 0)),
    )
    assert list_version_partitions(output, table_name, 2) == {"by_dataset_id=d0"}
    assert collect_sorted(store.read(table_name)) == sorted(
        [("d0", 1.0), *rows[2:]], key=repr
    )


def test_upserting_pooled_file_rewrites_only_its_dataset(spark, output):
    def make_lines_df(*rows):
        return constant_table(
            spark, rows, "dataset_id string, file_name string, line string"
        )

    store = Store(spark, None, output)
    table_name = "cohort_lines"
    rows = [
        (dataset, file_name, "old")
        for dataset in [*(f"d{i}" for i in range(150)), None]
        for file_name in "ab"
    ]
    store.upsert(table_name, make_lines_df(*rows))
    store.upsert(table_name, make_lines_df(("d0", "a", "new")))
    assert (
        list_version_partitions(output, table_name, 1),
        list_version_partitions(output, table_name, 2),
    ) == ({"pool"}, {"by_dataset_id=d0"})
    assert collect_sorted(store.read_as_stored(table_name)) == sorted(
        [("d0", "a", "new"), *rows[1:]], key=repr
    )
