"""Test that cohorts are read in few scans and that results match the individual readers, even for malformed files."""

import pytest

from targetrank.operators import diffexp, labels
from targetrank.schemas import FILE_KEY
from targetrank.sources import counts, htseq, series
from targetrank.sources.matrices import Matrices
from targetrank.store import Store
from tests.support import (
    executed_plans,
    make_cohort_lines,
    collect_sorted,
    make_series_lines,
)


@pytest.fixture
def lines(spark, source):
    # Synthetic files, some deliberately corrupted.
    metadata = make_series_lines(
        "X", geo_accession="ABC", characteristics_ch1=["nash", "nash", "control"]
    )
    rows = [
        *metadata,
        metadata[1] | {"line_no": None, "line": " !Sample_title\tNASH\tNASH\tObese"},
        metadata[1]
        | {
            "line_no": None,
            "line": "!Sample_characteristics_ch1\tsex: f\tsex: m\tsex: f",
        },
        metadata[1] | {"line_no": 7, "line": "probe_1\t1\t2\t3"},
        *make_cohort_lines(
            "X",
            "A_1.counts.txt.gz",
            "G\t1",
            "G\t5",
            "G\tnone",
            "H\t2",
            "__no_feature\t9",
            None,
        ),
        *make_cohort_lines("X", "B_1.counts.txt.gz", "G\t3"),
        *make_cohort_lines("X", "B_2.counts.txt.gz", "__ambiguous\t4"),
        *make_cohort_lines("X", "C_1.counts.txt.gz", None, ""),
        *make_cohort_lines(None, "D_1.counts.txt.gz", "G\t8"),
        *make_cohort_lines("X", "a.tsv.gz", "gene\ts1", "G\t1"),
        *make_cohort_lines("X", "b.tsv.gz", " ", None, ""),
        *make_cohort_lines("X", "a.csv.gz", "", "gene,s1,s2", "G,1,2", "G,7,7", "H,3"),
        *make_cohort_lines(
            "X", "a.gct.gz", "#1.2", "1\t1", "Name\tDescription\tA", "G\tg\t2.5"
        ),
        *make_cohort_lines(None, "a.csv.gz", "gene,s1", "G,1"),
        *make_cohort_lines("X", None, "G\t1"),
    ]
    return Store(spark, source(cohort_lines=rows * 2)).read("cohort_lines")


def test_read_cohorts_matches_individual_readers_in_three_scans(spark, lines, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    with executed_plans(spark) as plans:
        cohorts = diffexp.read_cohorts(lines)
    assert sum("cohort_lines.parquet" in plan for plan in plans) == 3

    readers = Matrices(lines, ["tsv", "csv", "gct"]), htseq.SampleFiles(lines)
    for actual_df, reader_dfs, columns in [
        (
            cohorts.counts.rows,
            [reader.rows() for reader in readers],
            [*FILE_KEY, "gene_id", "values"],
        ),
        (
            cohorts.counts.samples,
            [reader.samples() for reader in readers],
            [*counts.SAMPLE_KEY, "sample_id", "sample_pos"],
        ),
    ]:
        assert collect_sorted(actual_df.select(columns)) == collect_sorted(
            reader_dfs[0].select(columns).union(reader_dfs[1].select(columns))
        )
    assert collect_sorted(cohorts.described) == collect_sorted(
        labels.label_samples(series.parse_numbered_samples(lines))
    )
    assert collect_sorted(
        cohorts.counts.samples.filter("dataset_id = 'X'").select(
            "file_name", "column", "total"
        )
    ) == [
        ("A_1.counts.txt.gz", 0, 7.0),
        ("B_2.counts.txt.gz", 0, None),
        ("C_1.counts.txt.gz", 0, None),
        ("a.csv.gz", 0, 4.0),
        ("a.csv.gz", 1, 2.0),
        ("a.gct.gz", 0, 2.5),
    ]


def test_sample_headers_exclude_gene_and_probe_lines(lines):
    headers = (
        counts.read_sample_headers(lines)
        .filter("dataset_id = 'X'")
        .select("file_name", "line_no")
    )
    metadata = {("X_series_matrix.txt.gz", line_no) for line_no in (1, 2, None)}
    assert set(collect_sorted(headers)) == {
        ("a.tsv.gz", 1),
        ("b.tsv.gz", 1),
        ("a.csv.gz", 2),
        ("a.gct.gz", 3),
        *metadata,
    }


def test_empty_input_returns_no_cohorts(spark, source):
    cohorts = diffexp.read_cohorts(Store(spark, source()).read("cohort_lines"))
    assert (
        cohorts.counts.rows.isEmpty()
        and cohorts.counts.samples.isEmpty()
        and cohorts.described.isEmpty()
    )
