"""Tests for audits of incomplete stores, coverage estimates, column profiles and CLI exit codes."""

import pytest

from targetrank import cli
from targetrank.plans import audits
from targetrank.schemas import constant_table
from targetrank.store import Store
from tests.support import read_csv_export, read_table


@pytest.fixture
def broken(spark, tmp_path) -> str:
    """Create a store containing only a score table with missing columns."""
    scores = constant_table(
        spark, [("s", "t", "D")], "score_id string, ncrna_id string, disease_id string"
    )
    scores.write.parquet(f"{tmp_path}/broken/prior_scores.parquet")
    return f"{tmp_path}/broken"


def test_health_check_on_incomplete_store(spark, broken):
    assert {
        row.check_name: (row.n, row.status)
        for row in audits.health_check(spark, broken).collect()
    } == {
        "missing_tables": (2, "FAIL"),
        "missing_score_columns": (6, "FAIL"),
        "missing_pancan_columns": (4, "WARN"),
        "missing_curated_columns": (6, "WARN"),
        "score_rows": (1, "OK"),
        "master_rows": (0, "FAIL"),
        "curated_rows": (0, "WARN"),
        "distinct_diseases": (1, "OK"),
        "distinct_contexts": (0, "OK"),
        "scores_with_pancan": (0, "WARN"),
        "curated_with_symbol": (0, "OK"),
    }


def test_validate_scores_on_incomplete_store(spark, broken, output):
    results = {
        (row.check_name, row.subject): row.value
        for row in audits.validate_scores(spark, broken, output).collect()
    }
    assert {subject for check, subject in results if check == "nulls"} == {
        "score_id",
        "ncrna_id",
        "disease_id",
    }
    assert (
        results["max", "risk_score"],
        results["no_master_symbol", "prior_scores"],
    ) == (None, 1)
    status_by_table = {
        row["table_name"]: row["status"]
        for row in read_csv_export(Store(spark, None, output), "table_presence")
    }
    assert status_by_table == {
        "prior_scores": "present",
        "ncrna_master": "missing",
        "curated_targets": "missing",
    }


def test_coverage_estimates_are_close_to_exact_counts(spark, awkward):
    tables = {name: read_table(awkward, name) for name in audits.EVIDENCE_TABLES}
    tables["all"] = [row for rows in tables.values() for row in rows]
    estimates = audits.approx_evidence_coverage(spark, awkward).collect()
    assert sorted(row.source for row in estimates) == sorted(tables)
    for estimate in estimates:
        rows = tables[estimate.source]
        exact_counts = [
            len({row.get(column) for row in rows} - {None})
            for column in ("ncrna_id", "pubmed_id")
        ]
        assert estimate.n_rows == len(rows)
        assert [estimate.n_targets, estimate.n_papers] == pytest.approx(
            exact_counts, rel=0.02
        )


def test_profiles_report_null_counts_and_ranges(spark, awkward):
    tables = {name: read_table(awkward, name) for name in audits.EVIDENCE_TABLES}
    profiles = audits.profile_evidence(spark, awkward).collect()
    assert len(profiles) == sum(len(rows[0]) for rows in tables.values())
    for profile in profiles:
        values = [row[profile.column_name] for row in tables[profile.table_name]]
        numeric_values = [value for value in values if isinstance(value, (int, float))]
        assert profile[2:] == (
            len(values),
            values.count(None),
            min(numeric_values, default=None),
            max(numeric_values, default=None),
        )


def test_exit_code_distinguishes_failed_check_from_invalid_input(spark, tiny, broken):
    assert cli.main(["health_check", "--source", tiny], spark) == 0
    assert cli.main(["health_check", "--source", broken], spark) == 1
    assert cli.main(["clinical_features", "--source", broken], spark) == 2
