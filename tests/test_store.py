"""Tests for versioned tables, merges and exports."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from targetrank.errors import InvalidInput
from targetrank.schemas import constant_table
from targetrank.sinks import merge
from targetrank.store import Store
from tests.support import read_csv_export, collect_sorted

TABLE = "differential_expression"


@pytest.fixture
def rows(spark):
    return lambda *values: constant_table(spark, values, "dataset_id string, n int")


def test_output_table_takes_precedence_over_source(spark, source, output):
    store = Store(spark, source(ncrna_master=[{"ncrna_id": "old"}]), output)
    assert store.read("ncrna_master").first().ncrna_id == "old"
    store.replace("ncrna_master", constant_table(spark, [["new"]], "ncrna_id string"))
    assert collect_sorted(store.read("ncrna_master").select("ncrna_id", "symbol")) == [
        ("new", None)
    ]
    assert store.read_as_stored("ncrna_master").columns == ["ncrna_id"]
    assert Store(spark, store.source).read("ncrna_master").first().ncrna_id == "old"


def test_missing_table_raises_unless_optional(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read("clinical_links", optional=True).isEmpty()
    with pytest.raises(InvalidInput, match="clinical_links"):
        store.read("clinical_links")


def test_upsert_writes_incrementally_and_can_clear_partitions(spark, rows, output):
    store = Store(spark, None, output)
    store.upsert(
        TABLE, rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4), ("", 5))
    )
    store.upsert(TABLE, rows(("b", 6), (None, 7)), cleared=rows(("b", 0), ("c", 0)))
    expected = [("", 5), ("a", 1), ("a", 1), ("b", 6), (None, 7)]
    assert collect_sorted(Store(spark, None, output).read(TABLE)) == expected
    assert (
        spark.read.parquet(f"{output}/tables/{TABLE}/v000002")
        .filter("dataset_id = 'a'")
        .isEmpty()
    )


def test_read_rejects_patch_directories(spark, rows, output):
    store = Store(spark, None, output)
    store.upsert(TABLE, rows(("a", 1)))
    Path(output, "tables", TABLE, "v000002-patch").mkdir()
    with pytest.raises(InvalidInput, match="patch folders"):
        store.read(TABLE)


def test_failed_write_preserves_previous_version(spark, rows, output):
    store = Store(spark, None, output)
    store.upsert(TABLE, rows(("a", 1)))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS dataset_id", "int(1 / (id - 3)) AS n"
    )
    with pytest.raises(PySparkException):
        store.upsert(TABLE, failing_df)
    assert collect_sorted(store.read(TABLE)) == [("a", 1)]
    store.upsert(TABLE, rows(("a", 2)))
    assert collect_sorted(store.read(TABLE)) == [("a", 2)]


def test_upsert_replaces_entire_rows_and_evolves_schema(spark, rows):
    updates_df = constant_table(
        spark, [("a", "x"), ("c", "y")], "dataset_id string, note string"
    )
    merged_df = merge.upsert(rows(("a", 1), ("b", 2)), updates_df, ["dataset_id"])
    assert collect_sorted(merged_df) == [
        ("a", None, "x"),
        ("b", 2, None),
        ("c", None, "y"),
    ]


def test_upsert_columns_preserves_other_columns(spark, rows):
    existing_df = constant_table(
        spark, [("a", 1, "x"), ("b", 2, "y")], "dataset_id string, n int, note string"
    )
    updates_df = rows(("a", None), ("c", 3))
    expected = [("a", None, "x"), ("b", 2, "y")]
    assert (
        collect_sorted(
            merge.upsert_columns(existing_df, updates_df, ["dataset_id"], insert=False)
        )
        == expected
    )
    assert collect_sorted(
        merge.upsert_columns(existing_df, updates_df, ["dataset_id"])
    ) == [*expected, ("c", 3, None)]


def test_insert_missing_preserves_existing_rows_and_schema(spark, rows):
    incoming_df = constant_table(
        spark, [("a", "x"), ("c", "y")], "dataset_id string, note string"
    )
    assert collect_sorted(
        merge.insert_missing(rows(("a", 1)), incoming_df, ["dataset_id"])
    ) == [("a", 1), ("c", None)]


def test_csv_export_preserves_quotes_whitespace_newlines_and_arrays(spark, output):
    store = Store(spark, None, output)
    note = ' say "a, b"\nand \\ go '
    store.export_csv(
        "notes",
        constant_table(spark, [(note, ["x"])], "note string, items array<string>"),
    )
    assert read_csv_export(store, "notes") == [{"note": note, "items": '["x"]'}]
