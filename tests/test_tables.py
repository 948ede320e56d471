"""Tests for incremental writes and partition pruning in partitioned and bucketed tables."""

import random
import re
from pathlib import Path

import pytest

from targetrank.errors import InvalidInput
from targetrank.plans import reports
from targetrank.schemas import constant_table
from targetrank.sinks import versions
from targetrank.store import Store
from tests.support import executed_plans, collect_sorted

# IDs that would collide, be altered or cause errors with Spark's native partition directory naming.
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "a/b",
    "..",
    "é",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
    "~a",
    "a\n",
    "{a,b}",
]


def list_version_partitions(output, table_name, version):
    """Return the relative paths of the partitions written in a table version."""
    version_dir = Path(output, "tables", table_name, f"v{version:06d}")
    return {
        str(path.parent.relative_to(version_dir))
        for path in version_dir.rglob("*.parquet")
    }


def make_evidence(spark, *rows):
    return constant_table(spark, rows, "dataset_id string, log2fc double")


def test_upsert_writes_only_affected_partition_and_clears_it_when_empty(
    spark, source, output
):
    table_name = "expression_evidence"
    source_rows = [("a", 1.0), ("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 4.0)]
    store = Store(
        spark,
        source(
            expression_evidence=[{"dataset_id": d, "log2fc": x} for d, x in source_rows]
        ),
        output,
    )
    for version in range(1, 12):
        store.upsert(table_name, make_evidence(spark, ("b", version)))
        assert list_version_partitions(output, table_name, version) == {
            "by_dataset_id=b"
        }
    store.upsert(
        table_name, make_evidence(spark), cleared=make_evidence(spark, ("c", 0))
    )
    assert list_version_partitions(output, table_name, 12) == set()
    result_df = (
        Store(spark, None, output).read(table_name).select("dataset_id", "log2fc")
    )
    assert collect_sorted(result_df) == [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 11.0),
        (None, 4.0),
    ]

    store.compact(table_name)
    assert collect_sorted(
        store.read(table_name).select(result_df.columns)
    ) == collect_sorted(result_df)
    assert all("/v000013/" in path for path in store.read(table_name).inputFiles())
    store.upsert(table_name, make_evidence(spark), cleared=result_df)
    assert (
        store.read(table_name).isEmpty()
        and "padj" in store.read_as_stored(table_name).columns
    )


def test_edge_case_ids_get_distinct_partitions_and_round_trip(spark, output):
    store = Store(spark, None, output)
    table_name = "differential_expression"
    store.upsert(
        table_name, make_evidence(spark, *((dataset, 0) for dataset in EDGE_CASE_IDS))
    )
    store.upsert(
        table_name,
        make_evidence(spark, *((dataset, 1) for dataset in EDGE_CASE_IDS[1::2])),
    )
    assert len(list_version_partitions(output, table_name, 1)) == len(EDGE_CASE_IDS)
    assert collect_sorted(store.read(table_name)) == sorted(
        ((d, float(i % 2)) for i, d in enumerate(EDGE_CASE_IDS)), key=repr
    )
    assert collect_sorted(
        store.read(table_name).filter("dataset_id IN ('', '007')")
    ) == [("", 1.0), ("007", 1.0)]


def test_score_upsert_matches_ids_across_scopes_and_scoped_report_prunes_partitions(
    spark, source, output
):
    def make_scores(*rows):
        schema = "score_id string, disease_id string, context_id string, translational_score double"
        return constant_table(spark, rows, schema).selectExpr(
            "*", "score_id AS ncrna_id"
        )

    store = Store(spark, source(), output)
    table_name = "prior_scores"
    store.replace(
        table_name,
        make_scores(
            ("1", "D", "C", 1),
            ("2", "D", "C", 2),
            ("3", None, "C", 3),
            ("4", "E", "C", 4),
        ),
    )
    store.upsert(
        table_name,
        make_scores(("1", "D", "C", 5), ("3", "D", "C", 6)).selectExpr(
            "*", "'new' AS note"
        ),
    )
    assert list_version_partitions(output, table_name, 2) == {
        "by_disease_id=D/by_context_id=C"
    }
    result_df = store.read_as_stored(table_name).select(
        "score_id", "disease_id", "translational_score", "note"
    )
    assert collect_sorted(result_df) == [
        ("1", "D", 5, "new"),
        ("2", "D", 2, None),
        ("3", "D", 6, "new"),
        ("4", "E", 4, None),
    ]

    # Corrupt the other scope's files so that the report fails if it opens them.
    for path in Path(output).glob("tables/prior_scores/v000001/*/*/*.parquet"):
        path.write_bytes(b"unreadable")
    with executed_plans(spark) as plans:
        assert (
            reports.rank_targets(
                spark, store.source, output, disease_id="D", context_id="C"
            ).count()
            == 3
        )
    assert re.search(
        r"PartitionFilters: .*\(by_disease_id#\d+ = D\).*\(by_context_id#\d+ = C\)",
        "".join(plans),
    )


def test_upsert_appends_new_keys_and_rewrites_partition_only_for_existing_keys(
    spark, output
):
    def make_lines(*rows):
        return constant_table(
            spark, rows, "dataset_id string, file_name string, line string"
        )

    store = Store(spark, None, output)
    table_name = "cohort_lines"
    store.upsert(
        table_name,
        make_lines(("A", "one", "old"), ("A", "one", "older"), ("B", "one", "other")),
    )
    store.upsert(table_name, make_lines(("A", "two", "more")))
    assert spark.read.parquet(f"{output}/tables/{table_name}/v000002").count() == 1
    store.upsert(table_name, make_lines(("A", "one", "new")))
    assert list_version_partitions(output, table_name, 3) == {"by_dataset_id=A"}
    assert collect_sorted(store.read_as_stored(table_name)) == [
        ("A", "one", "new"),
        ("A", "two", "more"),
        ("B", "one", "other"),
    ]


def test_uncommitted_write_is_not_visible(spark, output, monkeypatch):
    store = Store(spark, None, output)
    table_name = "differential_expression"
    store.upsert(table_name, make_evidence(spark, ("a", 1), ("b", 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versions, "mark_complete", lambda *_: 1 / 0)
        store.upsert(
            table_name,
            make_evidence(spark, ("a", 2)),
            cleared=make_evidence(spark, ("b", 0)),
        )
    store.upsert(table_name, make_evidence(spark, ("c", 3)))
    assert collect_sorted(store.read(table_name)) == [("a", 1), ("b", 1), ("c", 3)]


def test_type_widening_rewrites_table(spark, output):
    store = Store(spark, None, output)
    table_name = "differential_expression"
    store.upsert(
        table_name,
        constant_table(spark, [("a", 1)], "dataset_id string, log2fc bigint"),
    )
    store.upsert(table_name, make_evidence(spark, ("b", 2.5)))
    assert collect_sorted(store.read(table_name)) == [("a", 1.0), ("b", 2.5)]
    with pytest.raises(InvalidInput, match="as a whole"):
        store.upsert("ncrna_master", make_evidence(spark))
