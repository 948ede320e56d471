"""Tests for differential expression on hand-computed cohorts and for ingest job outputs."""

import gzip
import math
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from targetrank.plans import chains, cohorts, cohorts_sql, ingest
from targetrank.schemas import constant_table
from targetrank.sources.matrices import Matrices
from targetrank.store import Store
from tests.support import (
    as_records,
    read_csv_export,
    make_cohort_lines,
    query_duckdb,
    make_series_lines,
    make_sheet_rows,
)

TITLES = ["NASH"] * 4 + ["Obese"] * 3
STAGES = ["fibrosis stage: 2"] * 4 + ["fibrosis stage: 0"] * 3
WORKED_EXAMPLE_VALUES = [15.5, 31.5, 63.5, 127.5, 1.5, 3.5, 7.5]


def make_cohort(dataset_id, count_format, titles=TITLES, **genes):
    """Build count matrix and metadata lines, by default for four disease and three healthy samples."""
    sample_ids = [f"s{i}" for i in range(7)]
    rows = [
        ["gene", *sample_ids],
        *([gene, *map(str, values)] for gene, values in genes.items()),
    ]
    separator = "," if count_format == "csv" else "\t"
    return [
        *make_cohort_lines(
            dataset_id, f"counts.{count_format}.gz", *map(separator.join, rows)
        ),
        *make_series_lines(
            dataset_id,
            geo_accession=sample_ids,
            title=titles,
            characteristics_ch1=STAGES,
        ),
    ]


@pytest.fixture
def deliveries(source):
    """Build a source with valid, low-expression, no-control and missing-file cohorts."""
    return source(
        cohort_lines=[
            *make_cohort(
                "GOOD",
                "tsv",
                G1=WORKED_EXAMPLE_VALUES,
                G2=WORKED_EXAMPLE_VALUES[::-1],
                G3=[9] * 7,
            ),
            *make_cohort("FAINT", "gct", G1=[0.1] * 7),
            *make_cohort(
                "ONE_GROUP", "tsv", titles=["NASH"] * 7, G1=WORKED_EXAMPLE_VALUES
            ),
            *make_cohort("UNLISTED", "csv", G1=WORKED_EXAMPLE_VALUES, G2=[9] * 7),
        ],
        sheet_rows=[
            *make_sheet_rows(
                "manifest",
                "dataset_id,count_format",
                "GOOD,tsv",
                "FAINT,gct",
                "ONE_GROUP,tsv",
                "LOST,csv",
            ),
            *make_sheet_rows(
                "symbol_map", "ensembl_id,symbol", "G1,KNOWN", "G2,NOVEL", first_id=10
            ),
        ],
        ncrna_master=[{"ncrna_id": "LNCRNA_0041", "symbol": "KNOWN"}],
        expression_evidence=[
            {"ncrna_id": "stale", "dataset_id": dataset}
            for dataset in ("GOOD", "FAINT", "ONE_GROUP", None)
        ],
    )


def read_evidence_keys(store):
    rows = store.read("expression_evidence").collect()
    return sorted((row.dataset_id or "", row.ncrna_id) for row in rows)


def test_manifest_ingest_replaces_datasets_idempotently(spark, deliveries, output):
    store = Store(spark, deliveries, output)
    for _ in range(2):
        statuses = {
            row.dataset_id: row.status
            for row in ingest.ingest_manifest(spark, deliveries, output).collect()
        }
        assert statuses == {
            "GOOD": "ingested",
            "FAINT": "ingested",
            "ONE_GROUP": "failed",
            "LOST": "skipped",
        }
        assert read_evidence_keys(store) == [
            ("", "stale"),
            ("GOOD", "LNCRNA_0041"),
            ("GOOD", "LNCRNA_0042"),
            ("ONE_GROUP", "stale"),
        ]
        master_df = store.read("ncrna_master").select(
            "symbol", "biotype", "transcript_count"
        )
        assert sorted(map(tuple, master_df.collect())) == [
            ("KNOWN", None, None),
            ("NOVEL", "lncRNA", 1),
        ]
        registry_df = store.read("dataset_registry").select(
            "dataset_id", "n_samples", "n_genes_ingested"
        )
        assert sorted(map(tuple, registry_df.collect())) == [
            ("FAINT", 7, 0),
            ("GOOD", 7, 3),
        ]
    reasons = {
        row["dataset_id"]: row["reason"]
        for row in read_csv_export(store, "cohorts_not_loaded")
    }
    assert reasons == {
        "ONE_GROUP": "no healthy samples",
        "LOST": "no count files in this format",
    }
    assert read_csv_export(store, "gene_mapping") == [
        {"dataset_id": "GOOD", "n_mapped": "2", "n_unmapped": "1"}
    ]
    assert all("v000001" in path for path in store.read("ncrna_master").inputFiles())


def test_corrupt_file_fails_only_its_cohort_and_preserves_existing_evidence(
    spark, deliveries, tmp_path, output
):
    files = defaultdict(list)
    for line in [
        *make_cohort(
            "GOOD", "tsv", G1=WORKED_EXAMPLE_VALUES, G2=WORKED_EXAMPLE_VALUES[::-1]
        ),
        *make_cohort("FAINT", "gct", G1=WORKED_EXAMPLE_VALUES),
    ]:
        files[tmp_path / "files" / line["dataset_id"] / line["file_name"]].append(
            line["line"]
        )
    for path, lines in files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        # Truncate the GCT matrix to simulate a corrupt file.
        path.write_bytes(
            gzip.compress("\n".join(lines).encode())[
                : -12 if "gct" in path.name else None
            ]
        )
    summary_df = ingest.ingest_manifest(
        spark, deliveries, output, files=str(tmp_path / "files")
    )
    statuses = dict(summary_df.select("dataset_id", "status").collect())
    assert (statuses["GOOD"], statuses["FAINT"]) == ("ingested", "failed")
    store = Store(spark, deliveries, output)
    assert {("FAINT", "stale"), ("GOOD", "LNCRNA_0041")} <= set(
        read_evidence_keys(store)
    )
    reasons = {
        row["dataset_id"]: row["reason"]
        for row in read_csv_export(store, "cohorts_not_loaded")
    }
    assert reasons["FAINT"].startswith("damaged file counts.gct.gz")


def test_single_format_ingest_writes_master_and_registry(spark, deliveries, output):
    store = Store(spark, deliveries, output)
    ingest.ingest_tsv_cohorts(spark, deliveries, output)
    ids_by_symbol = dict(
        store.read("ncrna_master").select("symbol", "ncrna_id").collect()
    )
    assert ids_by_symbol == {"KNOWN": "LNCRNA_0041", "NOVEL": "LNCRNA_0042"}
    ingest.ingest_gct_cohorts(spark, deliveries, output)
    registry_df = store.read("dataset_registry").select(
        "dataset_id", "n_disease", "n_healthy", "n_sig_genes"
    )
    assert list(map(tuple, registry_df.collect())) == [("FAINT", 4, 3, 0)]
    ingest.ingest_csv_cohorts(spark, deliveries, output, map_symbols=True)
    assert [
        target for dataset, target in read_evidence_keys(store) if dataset == "UNLISTED"
    ] == sorted(ids_by_symbol.values())


def test_sample_sheets_and_summaries_are_exported(spark, source, output):
    source_dir = source(
        cohort_lines=[
            *make_cohort_lines("A", "a.csv.gz", "gene,NASH_1,unclear", "G,1,3"),
            *make_cohort_lines("B", "b.csv.gz", "gene", "G"),
            *make_series_lines(
                "A",
                geo_accession="12",
                title="xy",
                characteristics_ch1=["NASH", "control"],
            ),
            *make_series_lines("B", geo_accession="3"),
        ]
    )

    def read_sorted_column(export_name, column):
        return sorted(
            row[column]
            for row in read_csv_export(Store(spark, None, output), export_name)
        )

    cohorts.build_sample_metadata(spark, source_dir, output)
    assert read_sorted_column("sample_metadata", "disease_label") == read_sorted_column(
        "sample_label_counts", "disease_label"
    )
    assert read_sorted_column("sample_metadata", "disease_label")[:2] == [
        "Healthy",
        "NASH",
    ]
    assert read_sorted_column("incomplete_series_files", "dataset_id") == ["B"]
    cohorts.fill_sample_sheet(spark, source_dir, output)
    assert read_sorted_column("sample_sheet_template", "disease_label") == [
        "TODO",
        "TODO",
    ]
    assert read_sorted_column("sample_sheet", "disease_label") == ["NASH", "REVIEW"]
    assert read_sorted_column("samples_to_review", "sample_id") == ["unclear"]
    cohorts.build_expression_summary(spark, source_dir, output)
    assert read_sorted_column("expression_summary", "expr_mean") == ["2.0"]
    assert read_sorted_column("matrices_without_samples", "dataset_id") == ["B"]


def test_sample_traits_are_parsed_and_exported_in_wide_format(spark, source, output):
    rows = [
        ["Fibrosis  Stage: 2", "no colon"],
        ["title: a: b", " : x"],
        ["FIBROSIS STAGE:3e0", ""],
        ["a.b:", ""],
    ]
    lines = [
        "!Sample_geo_accession\tS1\tS2",
        *("\t".join(["!Sample_characteristics_ch1", *row]) for row in rows),
    ]
    source_dir = source(
        cohort_lines=make_cohort_lines("A", "series_matrix.txt.gz", *lines)
    )
    traits_df = cohorts.tabulate_sample_traits(spark, source_dir, output).drop(
        "dataset_id", "sample_pos", "title"
    )
    assert sorted(map(tuple, traits_df.collect())) == [
        ("S1", "a.b", None, None),
        ("S1", "fibrosis_stage", "3e0", 3.0),
        ("S1", "title", "a: b", None),
    ]
    exported_rows = read_csv_export(Store(spark, None, output), "sample_traits")
    actual = {
        row["accession"]: (row["fibrosis_stage"], row["title:"], row["a.b"])
        for row in exported_rows
    }
    assert actual == {"S1": ("3e0", "a: b", None), "S2": (None, None, None)}


def test_gene_line_shuffle_excludes_header_arrays(spark, tiny, capsys):
    Matrices(Store(spark, tiny).read("cohort_lines")).rows().explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "sample_" in columns for columns in shuffle_inputs
    )


def test_csv_ingest_updates_only_registry_count_columns(spark, deliveries, output):
    store = Store(spark, deliveries, output)
    existing_rows = [("UNLISTED", "kept", 0), ("OTHER", "untouched", 5)]
    store.replace(
        "dataset_registry",
        constant_table(
            spark, existing_rows, "dataset_id string, platform string, n_disease bigint"
        ),
    )
    ingest.ingest_csv_cohorts(spark, deliveries, output, disease_id="DIS_009")
    registry_df = store.read("dataset_registry").select(
        "dataset_id", "platform", "n_disease", "n_genes_ingested"
    )
    assert sorted(map(tuple, registry_df.collect())) == [
        ("OTHER", "untouched", 5, None),
        ("UNLISTED", "kept", 4, 2),
    ]
    assert (
        store.read("expression_evidence").filter("disease_id = 'DIS_009'").count() == 2
    )


def test_approx_quartile_rank_error_is_within_one_percent(spark, tiny):
    cpm_by_gene = defaultdict(list)
    for row in query_duckdb(tiny, cohorts_sql.COUNTS_PER_MILLION):
        cpm_by_gene[row["gene_id"]].append(row["cpm"])
    profiles = as_records(cohorts.approx_expression_quantiles(spark, tiny))
    assert len(profiles) == len(cpm_by_gene)
    for profile in profiles:
        cpm = sorted(cpm_by_gene[profile["gene_id"]])
        n = len(cpm)
        exact_stats = [
            profile[name]
            for name in ("n_samples", "cpm_mean", "cpm_min", "cpm_max", "prevalence")
        ]
        assert exact_stats == pytest.approx(
            [n, sum(cpm) / n, cpm[0], cpm[-1], sum(x > 0 for x in cpm) / n]
        )
        for name, q in (("cpm_q1", 0.25), ("cpm_median", 0.5), ("cpm_q3", 0.75)):
            min_rank = max(1, math.floor((q - 0.01) * n))
            max_rank = min(n, math.ceil((q + 0.01) * n) + 1)
            assert cpm[min_rank - 1] <= profile[name] <= cpm[max_rank - 1]
