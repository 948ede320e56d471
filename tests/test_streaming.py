"""Streaming results match batch results regardless of row arrival order or restarts."""

import hashlib
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from targetrank.plans import cohorts_sql, features_sql, ingest_sql, uploads_sql
from targetrank.runtime import get_scratch_root
from targetrank.store import Store
from targetrank.streaming import cohorts, evidence
from targetrank.streaming.feeds import read_table_stream
from tests.support import (
    assert_same_rows,
    executed_plans,
    make_cohort_lines,
    query_duckdb,
    make_series_lines,
)

STREAMS = {
    "differential_expression": (
        cohorts.follow_differential_expression,
        "cohort_lines",
        ingest_sql.HTSEQ_TESTS,
    ),
    "sample_totals": (
        cohorts.follow_sample_totals,
        "cohort_lines",
        cohorts_sql.SAMPLE_TOTALS,
    ),
    "expression_features": (
        evidence.follow_expression_features,
        "expression_evidence",
        features_sql.EXPRESSION_FEATURES,
    ),
    "binding_features": (
        evidence.follow_binding_features,
        "sheet_rows",
        uploads_sql.LATEST_BINDINGS,
    ),
}
UNCHANGED_FILES = ["A_1.counts.txt.gz", "D_1.counts.txt.gz"]


class CrashAfterWrite(Store):
    """Store that fails after writing a micro-batch, before the checkpoint is committed."""

    def upsert(self, *args, **kwargs):
        super().upsert(*args, **kwargs)
        raise TimeoutError("stopped")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_and_matches_batch_result(
    spark, awkward, tmp_path, output, name
):
    start_query, table, sql = STREAMS[name]
    rows = pq.read_table(f"{awkward}/{table}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / "feed"
    input_dir.mkdir()

    pq.write_table(rows.take(shuffled_indices[::2]), input_dir / "first.parquet")
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_query(
            read_table_stream(spark, table, str(input_dir)),
            CrashAfterWrite(spark, None, output),
        ).awaitTermination()
    pq.write_table(rows.take(shuffled_indices[1::2]), input_dir / "second.parquet")
    store = Store(spark, None, output)
    start_query(
        read_table_stream(spark, table, str(input_dir)), store
    ).awaitTermination()
    assert_same_rows(store.read(name).drop("last_updated"), query_duckdb(awkward, sql))


def test_state_partitions_apply_without_changing_session_config(spark, source, output):
    source_dir = source(expression_evidence=[{"ncrna_id": "T"}])
    original_conf = spark.conf.getAll
    stream = read_table_stream(
        spark,
        "expression_evidence",
        f"{source_dir}/expression_*.parquet",
        state_partitions=1,
    )
    query = evidence.follow_expression_features(stream, Store(spark, None, output))
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    assert {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    } == {1}
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_micro_batch_reads_only_its_datasets_and_cleans_up_scratch_files(
    spark, source, tmp_path, output
):
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    input_dir = tmp_path / "feed"
    store = Store(spark, None, output)
    input_dir.mkdir()
    initial_scratch_paths = set(scratch_dir.iterdir())
    for dataset in ("A/1", ""):
        # Corrupt the existing journal files so that the micro-batch fails if it reads them.
        for journal_file in Path(output).glob("journals/**/*.parquet"):
            journal_file.write_bytes(b"unreadable")
        counts = [
            line
            for s in "ABC"
            for line in make_cohort_lines(
                dataset, f"{s}_1.counts.txt.gz", f"G\t{ord(s)}"
            )
        ]
        metadata = make_series_lines(
            dataset,
            geo_accession="ABC",
            characteristics_ch1=["nash", "nash", "control"],
        )
        lines = pq.read_table(
            f"{source(cohort_lines=[*counts, *metadata])}/cohort_lines.parquet"
        )
        pq.write_table(lines, input_dir / f"{len(dataset)}.parquet")
        cohorts.follow_differential_expression(
            read_table_stream(spark, "cohort_lines", str(input_dir)), store
        ).awaitTermination()
    assert sorted(
        row.dataset_id for row in store.read("differential_expression").collect()
    ) == ["", "A/1"]
    assert set(scratch_dir.iterdir()) <= initial_scratch_paths


def test_metadata_correction_removes_stale_results(spark, source, tmp_path, output):
    counts = [
        line
        for s in "ABC"
        for line in make_cohort_lines(
            "X", f"{s}_1.counts.txt.gz", f"G\t{ord(s)}", "H\t9"
        )
    ]
    metadata = make_series_lines(
        "X", geo_accession="ABC", characteristics_ch1=["nash", "nash", "control"]
    )
    correction = {**metadata[0], "line_no": 9, "line": "!Sample_geo_accession\tA\tB\tZ"}
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    store = Store(spark, None, output)
    for batch_index, (lines, n_genes) in enumerate(
        [([*counts, *metadata], 2), ([correction], 0)]
    ):
        pq.write_table(
            pq.read_table(f"{source(cohort_lines=lines)}/cohort_lines.parquet"),
            input_dir / f"{batch_index}.parquet",
        )
        cohorts.follow_differential_expression(
            read_table_stream(spark, "cohort_lines", str(input_dir)), store
        ).awaitTermination()
        assert store.read("differential_expression").count() == n_genes


def test_micro_batch_parses_only_changed_files_and_retracts_stale_results(
    spark, source, tmp_path, output
):
    def make_count_lines(file_stem, line_offset, **gene_counts):
        lines = make_cohort_lines(
            "X",
            f"{file_stem}.counts.txt.gz",
            *(f"{gene}\t{count}" for gene, count in gene_counts.items()),
        )
        return [line | {"line_no": line["line_no"] + line_offset} for line in lines]

    metadata = make_series_lines(
        "X", geo_accession="ABCDE", characteristics_ch1=["nash"] * 3 + ["control"] * 2
    )
    unchanged_lines = [
        *make_count_lines("A_1", 0, G=10, H=30, SAME=40),
        *make_count_lines("D_1", 0, G=25, H=15, SAME=40),
    ]
    first_batch = [
        *unchanged_lines,
        *metadata,
        *make_count_lines("B_1", 0, G=7, H=-1, SAME=1),
        *make_count_lines("C_1", 0, G=1, GONE=9),
    ]
    second_batch = [
        *make_count_lines("B_1", 10, H=13, SAME=20),
        *make_count_lines("C_2", 0, G=3, H=2, SAME=5),
        *make_count_lines("E_1", 0, H=4, SAME=4),
    ]
    third_batch = [
        metadata[0] | {"line_no": 9, "line": "!Sample_geo_accession\tA\tB\tE\tD\tC"}
    ]
    store = Store(spark, None, output)
    input_dir = tmp_path / "feed"
    ingested_lines = []
    input_dir.mkdir()
    for batch_index, lines in enumerate([first_batch, second_batch, third_batch]):
        pq.write_table(
            pq.read_table(f"{source(cohort_lines=lines)}/cohort_lines.parquet"),
            input_dir / f"{batch_index}.parquet",
        )
        cohorts.follow_differential_expression(
            read_table_stream(spark, "cohort_lines", str(input_dir)), store
        ).awaitTermination()
        ingested_lines += lines
        # Remove the unchanged files' lines from the journal so that reparsing them would alter the result.
        for path in Path(output).glob("journals/*/lines/*/*.parquet"):
            remaining_rows = pq.read_table(
                path,
                partitioning=None,
                filters=[("file_name", "not in", UNCHANGED_FILES)],
            )
            pq.write_table(remaining_rows, path)
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        if batch_index:
            expected = query_duckdb(
                source(cohort_lines=ingested_lines), ingest_sql.HTSEQ_TESTS
            )
            assert_same_rows(store.read("differential_expression"), expected)
    assert store.read("differential_expression").filter("gene_id = 'SAME'").first()[
        2:4
    ] == (0, 1)


def test_journal_buckets_datasets_and_reads_legacy_partitions(
    spark, source, tmp_path, output
):
    input_dir = tmp_path / "feed"
    store = Store(spark, None, output)
    journal_dir = Path(output, "journals", "sample_totals")
    input_dir.mkdir()
    lines = [
        line
        for i in range(300)
        for line in make_cohort_lines(f"D{i}", "A_1.counts.txt.gz", "G\t1", f"H\t{i}")
    ]
    rows = pq.read_table(f"{source(cohort_lines=lines)}/cohort_lines.parquet")
    legacy_partition = journal_dir / f"dataset={hashlib.md5(b'D0').hexdigest()}"
    legacy_partition.mkdir(parents=True)
    pq.write_table(
        rows.slice(0, 1).drop_columns("arrived_at"), legacy_partition / "part.parquet"
    )
    pq.write_table(rows.slice(1), input_dir / "0.parquet")
    cohorts.follow_sample_totals(
        read_table_stream(spark, "cohort_lines", str(input_dir)), store
    ).awaitTermination()
    assert len(list(journal_dir.glob("dataset=*"))) == 16 + 1
    totals_df = store.read("sample_totals").select("dataset_id", "total_count")
    assert dict(totals_df.collect()) == {f"D{i}": 1 + i for i in range(300)}


def test_journal_resolves_partitions_by_hashing_distinct_dataset_ids(spark, output):
    batch_df = spark.range(50).selectExpr(
        "nullif('D' || id % 5, 'D0') AS dataset_id", "'f' AS file_name", "id"
    )
    with executed_plans(spark) as plans:
        journal_df = cohorts._append_and_read_journal(
            Store(spark, None, output), "lines", batch_df
        )
    assert sorted(row.id for row in journal_df.collect()) == list(range(50))
    (distinct_plan,) = [plan for plan in plans if "HashAggregate" in plan]
    assert re.search(r"Keys \[1\]: \[dataset_id#", distinct_plan)


def test_micro_batch_with_dirty_rows_is_scanned_twice_and_aggregated_once(
    spark, source, tmp_path, output
):
    # Synthetic count files with some deliberately malformed lines.
    counts = [
        line
        for s in "ABC"
        for line in make_cohort_lines(
            "X", f"{s}_1.counts.txt.gz", f"G\t{ord(s)}", "H\t9", None, ""
        )
    ]
    metadata = make_series_lines(
        "X", geo_accession="ABC", characteristics_ch1=["nash", "nash", "control"]
    )
    lines = [
        *counts,
        *metadata,
        *make_cohort_lines(None, "A_1.counts.txt.gz", "G\t1"),
    ] * 2
    store = Store(spark, None, output)
    input_dir = tmp_path / "feed"
    input_dir.mkdir()

    def ingest_batch(file_name, rows):
        pq.write_table(
            pq.read_table(f"{source(cohort_lines=rows)}/cohort_lines.parquet"),
            input_dir / file_name,
        )
        query = cohorts.follow_differential_expression(
            read_table_stream(spark, "cohort_lines", str(input_dir)), store
        )
        query.awaitTermination()
        return query.lastProgress.numInputRows

    with executed_plans(spark) as plans:
        assert ingest_batch("first.parquet", lines) == 2 * len(lines)
    assert sum("log2(" in plan.lower() for plan in plans) == 1
    ingest_batch("irrelevant.parquet", make_cohort_lines("X", None, "G\t1"))
    assert_same_rows(
        store.read("differential_expression"),
        query_duckdb(source(cohort_lines=lines), ingest_sql.HTSEQ_TESTS),
    )
    assert store.read("differential_expression").count() == 2
