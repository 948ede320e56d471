"""Test how the pipeline from cohort files to scores computes its published output."""

import pytest

from targetrank.plans import chains, scoring_sql
from targetrank.store import Store
from tests.support import assert_same_rows, executed_plans, query_duckdb

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_edge_case_scores_are_computed_once_for_published_table_and_result(
    spark, awkward, output
):
    with executed_plans(spark) as plans:
        scores = chains.rescore_after_ingest(spark, awkward, output)
    assert (
        sum(" AS scaled_risk#" in plan or " AS scaled_level#" in plan for plan in plans)
        == 1
    )
    assert_same_rows(scores, query_duckdb(awkward, scoring_sql.SCORES_AFTER_LOAD))
    published = (
        Store(spark, awkward, output)
        .read_as_stored("prior_scores")
        .filter("n_pathways IS NOT NULL")
    )
    assert published.count() == scores.count()
