"""Tests that jobs return the same results from raw input files as from stored tables."""

import csv
import gzip
import io
import json
import re
import tarfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.datasource import EqualTo

from targetrank.errors import InvalidInput
from targetrank.plans import (
    cohorts,
    cohorts_sql,
    deliveries,
    features,
    features_sql,
    ingest,
    uploads,
    uploads_sql,
)
from targetrank.sources import archives, cohort_files
from targetrank.sources.files import read_cohort_folder, read_curation
from targetrank.store import Store
from tests.support import (
    as_records,
    assert_same_rows,
    executed_plans,
    read_csv_export,
    query_duckdb,
    read_table,
    make_sheet_rows,
)


def add_member(archive: tarfile.TarFile, name: str, content: bytes) -> None:
    member = tarfile.TarInfo(name)
    member.size = len(content)
    archive.addfile(member, io.BytesIO(content))


@pytest.fixture(scope="module")
def delivery(tiny, tmp_path_factory) -> str:
    """Write the sample cohorts as gzipped Latin-1 files, with one cohort's count files in a tar archive."""
    files = defaultdict(dict)
    for row in read_table(tiny, "cohort_lines"):
        files[row["dataset_id"], row["file_name"]][row["line_no"]] = row["line"] or ""
    input_dir = tmp_path_factory.mktemp("cohort files+")
    archived_dataset = min(
        dataset for dataset, name in files if name.endswith(".counts.txt.gz")
    )
    for (dataset, name), lines in files.items():
        (input_dir / dataset).mkdir(exist_ok=True)
        content = gzip.compress(
            "\n".join(lines[n] for n in sorted(lines)).encode("latin-1", "replace")
        )
        if dataset == archived_dataset and name.endswith(".counts.txt.gz"):
            with tarfile.open(input_dir / dataset / "raw.tar", "a") as archive:
                add_member(archive, f"inner/{name}", content)
        else:
            (input_dir / dataset / name).write_bytes(content)
    return str(input_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (cohorts.read_count_matrix, cohorts_sql.COUNT_MATRIX_CELLS),
        (cohorts.read_gct, cohorts_sql.GCT_CELLS),
        (cohorts.read_htseq_counts, cohorts_sql.HTSEQ_CELLS),
        (cohorts.read_series_matrix, cohorts_sql.DESCRIBED_SAMPLES),
    ],
    ids=["matrix", "gct", "htseq", "series"],
)
def test_directory_input_matches_table_input(spark, tiny, tmp_path, delivery, job, sql):
    assert_same_rows(job(spark, str(tmp_path), files=delivery), query_duckdb(tiny, sql))


def test_unreadable_members_are_skipped_and_reported(spark, tmp_path, output):
    cohort_dir = tmp_path / "files" / "A+B é"
    cohort_dir.mkdir(parents=True)
    # Synthetic corrupt inputs: a member that is not valid gzip and an archive that is actually HTML.
    with tarfile.open(cohort_dir / "raw.tar", "w") as archive:
        add_member(archive, "S1_x.counts.txt.gz", gzip.compress(b"G\t4\n"))
        add_member(archive, "S2_x.counts.txt.gz", b"not gzip")
    (cohort_dir / "page.tar").write_text("<html>Not found</html>")
    (cohort_dir / "S3_x.counts.txt.gz").write_bytes(gzip.compress(b""))
    counts_df = cohorts.read_htseq_counts(
        spark, str(tmp_path), output, files=str(cohort_dir.parent)
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("A+B é", "G", 1, "S1", 4.0),
        ("A+B é", "G", 2, "S3", 0.0),
    ]
    error_rows = read_csv_export(Store(spark, None, output), "unreadable_members")
    assert sorted(row["file_name"] for row in error_rows) == [
        "S2_x.counts.txt.gz",
        "page.tar",
    ]


@pytest.fixture
def two_cohorts(tmp_path) -> Path:
    """Write two cohorts, each as a tar archive containing a count matrix and its metadata."""
    files = {
        "m.csv.gz": "gene,a,b,c\nGé,1,2,3\nH,3,2,1",
        "series_matrix.txt.gz": "!Sample_geo_accession\ta\tb\tc\n!Sample_characteristics_ch1"
        + "".join(f"\tfibrosis stage: {stage}" for stage in (0, 2, 3)),
    }
    for dataset in "AB":
        (tmp_path / "files" / dataset).mkdir(parents=True)
        with tarfile.open(tmp_path / "files" / dataset / "all.tar", "w") as archive:
            for name, text in files.items():
                add_member(archive, name, gzip.compress(text.encode("latin-1")))
    return tmp_path / "files"


def test_manifest_filter_pushdown_prunes_unlisted_cohorts(
    spark, source, two_cohorts, monkeypatch
):
    source_dir = source(
        sheet_rows=make_sheet_rows("manifest", "dataset_id,count_format", "A,csv")
    )
    with executed_plans(spark) as plans:
        (entry,) = ingest.ingest_manifest(
            spark, source_dir, files=str(two_cohorts)
        ).collect()
    assert (entry.dataset_id, entry.status, entry.n_genes_ingested) == (
        "A",
        "ingested",
        2,
    )
    (scan,) = [plan for plan in plans if "BatchScan cohort_files" in plan]
    assert not re.search(
        r"dataset_id#\d+ = A", scan
    ), "Spark, and not the source, applies the filter"

    listed_dirs = []
    original_entries = cohort_files._entries
    monkeypatch.setattr(
        cohort_files,
        "_entries",
        lambda path: listed_dirs.append(Path(path).name) or original_entries(path),
    )
    reader = cohort_files.CohortFilesDataSource(
        {"path": str(two_cohorts), "fixed_filter": "true"}
    ).reader(None)
    assert not list(reader.pushFilters([EqualTo(("dataset_id",), "A")]))
    assert {
        stream.dataset_id
        for partition in reader.partitions()
        for stream in partition.value
    } == {"A"}
    assert listed_dirs == ["files", "A"]


@pytest.mark.parametrize(
    "condition, n_files, n_lines",
    [
        ("dataset_id = 'A'", 2, 5),
        ("dataset_id NOT IN ('B', 'C') AND file_name LIKE '%.csv.gz'", 1, 3),
        ("dataset_id < 'B' AND file_name NOT LIKE 'series%' AND line LIKE 'Gé%'", 1, 1),
        ("dataset_id LIKE '%Z%'", 1, 0),
    ],
)
def test_data_source_creates_partitions_only_for_matching_files(
    spark, two_cohorts, condition, n_files, n_lines
):
    df = cohort_files.load(spark, str(two_cohorts), condition)
    with executed_plans(spark) as plans:
        assert len([row for row in df.collect() if row.line is not None]) == n_lines
    assert df.rdd.getNumPartitions() == n_files and "cohort_files" in plans[0]


@pytest.mark.parametrize("where", [None, "true", "file_name LIKE '%.csv.gz'"])
def test_filters_on_shared_source_are_independent(spark, two_cohorts, where):
    cohort_files.register(spark)
    input_dir = str(two_cohorts)
    loaded_df = (
        cohort_files.load(spark, input_dir, where)
        if where
        else spark.read.format("cohort_files").load(input_dir)
    )
    lines_df = loaded_df.filter("line LIKE 'H,%'")
    cohort_a_df, cohort_b_df = (
        lines_df.filter(lines_df.dataset_id == dataset) for dataset in "AB"
    )
    for df, expected in (
        (cohort_a_df, "A"),
        (lines_df, "AB"),
        (cohort_a_df.union(cohort_b_df), "AB"),
    ):
        assert sorted(row.dataset_id for row in df.collect()) == list(expected)
    assert {row.dataset_id for row in loaded_df.collect()} == {"A", "B"}


def test_filters_cohorts_when_list_exceeds_pushdown_limit(
    spark, two_cohorts, monkeypatch
):
    monkeypatch.setattr("targetrank.sources.files.MAX_PUSHED_COHORTS", 1)
    dataset_ids_df = spark.sql("SELECT explode(array('B', 'C')) AS dataset_id")
    assert {
        row.dataset_id
        for row in read_cohort_folder(
            spark, str(two_cohorts), dataset_ids_df
        ).lines.collect()
    } == {"B"}


def test_uploads_with_different_schemas_match_table_input(spark, tiny, tmp_path):
    files = defaultdict(list)
    for row in sorted(read_table(tiny, "sheet_rows"), key=lambda row: row["row_id"]):
        if row["sheet"] == "binding":
            files[row["file_name"], tuple(row["header"])].append(row["cells"])
    for index, ((_, header), rows) in enumerate(files.items()):
        with open(tmp_path / f"upload {index}.csv", "w", newline="") as file:
            csv.writer(file).writerows([header, *rows])
    loaded_df = uploads.load_binding_features(
        spark, str(tmp_path), files=f"{tmp_path}/*.csv"
    )
    assert_same_rows(loaded_df, query_duckdb(tiny, uploads_sql.BINDING_FEATURES))


def test_curation_export_round_trip(spark, awkward, output):
    store = Store(spark, awkward, output)
    records = as_records(uploads.load_curated_targets(spark, awkward, output))
    part_files = Path(store.export_path("curation_json")).glob("*.json")
    assert_same_rows(
        [json.loads(line) for part_file in part_files for line in part_file.open()],
        records,
    )
    assert_same_rows(
        uploads.load_curated_targets(
            spark, awkward, output, files=store.export_path("curation")
        ),
        records,
    )
    assert (
        store.read("curation").count()
        == store.read("curated_literature").count()
        == len(records)
    )
    assert {"aliases", "modality_bias", "cell_context"}.isdisjoint(
        store.read("curated_literature").columns
    )
    assert sum(
        int(row["count"]) for row in read_csv_export(store, "curation_counts")
    ) == 2 * len(records)
    assert_same_rows(
        features.curated_features(spark, None, output),
        query_duckdb(awkward, features_sql.CURATED_FEATURES),
    )


def test_imported_files_are_available_to_downstream_jobs(
    spark, tiny, tmp_path, delivery, output
):
    for _ in range(2):
        deliveries.import_cohort_files(spark, None, output, files=delivery)
    assert_same_rows(
        cohorts.read_gct(spark, None, output), query_duckdb(tiny, cohorts_sql.GCT_CELLS)
    )
    for name, level in (("b.csv", 1), ("a.csv", 2)):
        (tmp_path / name).write_text(f"GeneSymbol,expr_mean_tcga_pancan\nA,{level}\n")
        deliveries.import_sheets(
            spark, None, output, sheet="pancancer", files=str(tmp_path / name)
        )
    assert features.pancancer_features(spark, None, output).first()[:2] == ("A", 2)


def test_wide_uploads_load_without_truncation(spark, tmp_path):
    extra_columns = [f"extra_{i}" for i in range(298)]
    for name, header in (
        ("wide", extra_columns),
        ("broken_header", ["line\nbreak", *extra_columns[:20]]),
    ):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [
                    [*header, "ncrna_id", "peak_density"],
                    [*header, "T", "0.5", "surplus"],
                ]
            )
        loaded_df = uploads.load_binding_features(spark, str(tmp_path), files=file.name)
        assert tuple(loaded_df.select("ncrna_id", "peak_density").first()) == ("T", 0.5)


def test_curation_row_ids_are_ordered_by_file_name_not_size(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("symbol\nA\n")
    (tmp_path / "part-1.csv").write_text("symbol\nB\nC\n" + "D" * 5000)
    rows = read_curation(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [row.symbol[0] for row in rows] == list("ABCD")


def test_rejects_curation_missing_required_column(spark, tmp_path):
    (tmp_path / "curation.csv").write_text("symbol,pmid\nA,1\n")
    with pytest.raises(InvalidInput, match="evidence_tier"):
        uploads.load_curated_targets(
            spark, str(tmp_path), files=str(tmp_path / "curation.csv")
        )


def test_small_files_are_batched_without_data_loss(tmp_path, monkeypatch):
    (tmp_path / "A").mkdir()
    for index in range(40):
        (tmp_path / "A" / f"{index}.gz").write_bytes(
            gzip.compress(f"first\n{index}".encode())
        )
    reader = cohort_files._CohortFilesReader(str(tmp_path), 1, False)
    (partition,) = reader.partitions()
    (batch,) = reader.read(partition)
    expected = {
        (f"{n}.gz", *line)
        for n in range(40)
        for line in enumerate([None, "first", str(n)])
    }
    assert (
        len(batch) == 120
        and {(r["file_name"], r["line_no"], r["line"]) for r in batch.to_pylist()}
        == expected
    )
    monkeypatch.setattr(archives, "BATCH_BYTES", 500)
    small_batches = list(reader.read(partition))
    assert (
        1 < len(small_batches) < 40
        and [row for small_batch in small_batches for row in small_batch.to_pylist()]
        == batch.to_pylist()
    )
