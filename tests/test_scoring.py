"""Tests for hand-computed scores, scoring invariants and published output."""

import json

import pytest

from targetrank.errors import InvalidInput
from targetrank.operators import coherence
from targetrank.operators.features import (
    expression_features,
    fill_missing_expression_features,
)
from targetrank.operators.scopes import Scopes
from targetrank.plans import features, features_sql
from targetrank.schemas import constant_table
from targetrank.store import Store
from tests.support import (
    assert_same_rows,
    make_cohort_lines,
    query_duckdb,
    make_sheet_rows,
)


def test_joined_scopes_match_inlined_scopes(spark, awkward):
    store = Store(spark, awkward)
    evidence_df = store.read("expression_evidence")
    targets_df = store.read("ncrna_master").select("ncrna_id")
    joined_scopes = Scopes(evidence_df, max_inline=2)
    assert_same_rows(
        joined_scopes.repeat(targets_df), Scopes(evidence_df).repeat(targets_df)
    )
    studies_df = coherence.score_studies(
        store.read("perturbation_evidence"), store.read("expected_biology")
    )
    assert_same_rows(
        coherence.aggregate_scope_features(studies_df, joined_scopes),
        query_duckdb(awkward, features_sql.SCOPE_COHERENCE),
    )


def test_stronger_opposing_study_increases_contradiction_penalty(spark):
    studies_df = constant_table(
        spark,
        [("T", "beneficial", 0.6, 1.0, 0.0), ("T", "harmful", 0.8, 1.0, 0.0)],
        """ncrna_id string, effect string, coherence_score double, evidence_quality double,
        safety_penalty double""",
    )
    row = coherence.summarise_studies(studies_df, ["ncrna_id"]).first()
    assert (row.contradiction_flag, row.contradiction_ratio) == (1, 0.5)
    assert (
        row.contradiction_penalty,
        row.final_perturbation_biology_score,
    ) == pytest.approx((0.7, 0.473261), abs=1e-6)


def test_scopes_without_stored_features_compute_them_from_evidence(spark, source):
    de_results = [
        ("A", 0.01, "up"),
        ("A", 0.05, "up"),
        ("B", 0.01, "mixed"),
        ("B", 0.2, "down"),
    ]
    rows = [
        {
            "ncrna_id": "T",
            "disease_id": disease,
            "context_id": "C",
            "dataset_id": dataset,
            "padj": padj,
            "direction": direction,
        }
        for disease in ("stored", "direct")
        for dataset, padj, direction in de_results
    ]
    evidence_df = Store(spark, source(expression_evidence=rows)).read(
        "expression_evidence"
    )
    merged_df = fill_missing_expression_features(
        expression_features(evidence_df.filter("disease_id = 'stored'")), evidence_df
    )
    actual = {
        row.disease_id: (row.n_expression_studies, row.sig_rate, row.de_consistency)
        for row in merged_df.collect()
    }
    assert actual == {"stored": (2, 0.75, 1), "direct": (4, 0.75, 2 / 3)}


def test_expression_features_require_evidence(spark, source):
    with pytest.raises(InvalidInput):
        features.build_expression_features(spark, source())


def test_feature_matrix_includes_cohort_summary_when_enabled(spark, source):
    source_dir = source(
        ncrna_master=[{"ncrna_id": "T", "symbol": " S "}, {"ncrna_id": "U"}],
        cohort_lines=make_cohort_lines("A", "a.csv.gz", "gene,x,y", "G2,7,9", "G1,1,3"),
        sheet_rows=make_sheet_rows("symbol_map", "ensembl_id,symbol", "G1,S", "G2,S"),
    )
    matrix_df = features.build_feature_matrix(
        spark, source_dir, disease_id="D", context_id="C", cohort_summary=True
    )
    actual = matrix_df.select("ncrna_id", "expr_mean", "expr_max").collect()
    assert sorted(map(tuple, actual)) == [("T", 2, 3), ("U", 0, 0)]
