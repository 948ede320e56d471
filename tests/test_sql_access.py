"""Tests for querying the store using SQL with named parameters."""

import re

import pytest
from pyspark.errors import AnalysisException

from targetrank import cli
from targetrank.errors import InvalidInput
from targetrank.schemas import constant_table
from targetrank.store import Store
from tests.support import collect_sorted

# Synthetic SQL injection payloads for testing parameter binding.
SQL_INJECTION_PAYLOADS = [
    "O'Neil",
    "' OR '1'='1",
    "\\' OR true --",
    'a"b',
    "x'; DROP VIEW t; --",
    ":id",
    "${env:HOME}",
    "\\",
]


def test_parameter_binding_prevents_sql_injection(spark, source):
    store = Store(
        spark,
        source(
            ncrna_master=[
                {"ncrna_id": value} for value in [*SQL_INJECTION_PAYLOADS, "other"]
            ]
        ),
    )
    params = {
        f"id{index}": payload for index, payload in enumerate(SQL_INJECTION_PAYLOADS)
    }
    query = " UNION ALL ".join(
        f"SELECT '{name}', ncrna_id FROM ncrna_master WHERE ncrna_id = :{name}"
        for name in params
    )
    assert collect_sorted(store.sql(query, params)) == list(params.items())


def test_sql_reads_latest_data_and_preserves_existing_temp_views(spark, source, output):
    store = Store(
        spark, source(prior_scores=[{"score_id": "a"}, {"score_id": "b"}]), output
    )
    store.upsert(
        "prior_scores",
        constant_table(spark, [("b", "wider")], "score_id string, note string"),
    )
    store.replace("my table", spark.range(3))
    spark.range(1).createTempView("prior_scores")
    try:
        query = "SELECT score_id, note, risk_score, (SELECT count(*) FROM `my table`) FROM prior_scores ORDER BY 1 DESC"
        assert store.sql(query).collect() == [
            ("b", "wider", None, 3),
            ("a", None, None, 3),
        ]
        assert spark.table("prior_scores").columns == ["id"]
    finally:
        spark.catalog.dropTempView("prior_scores")


def test_missing_known_table_is_empty_but_other_errors_propagate(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "clinical_links.parquet").write_text("no Parquet")
    store = Store(spark, str(tmp_path))
    empty_df = store.sql(
        "SELECT pearson_r, peak_density FROM pathway_links FULL JOIN binding_features USING (ncrna_id)"
    )
    assert empty_df.collect() == [] and [
        data_type for _, data_type in empty_df.dtypes
    ] == ["double", "double"]
    with pytest.raises(Exception, match="clinical_links.parquet"):
        store.sql("SELECT * FROM clinical_links").collect()
    for query in ("SELECT * FROM no_such_table", "SELECT :unbound"):
        with pytest.raises((AnalysisException, InvalidInput)):
            store.sql(query)


def test_rejects_write_statements(spark, source):
    store = Store(spark, source(disease_context=[{"disease_id": "D"}]))
    for prefix in ("", "WITH one AS (SELECT 1) "):
        with pytest.raises(InvalidInput, match="not a query"):
            store.sql(f"{prefix}INSERT OVERWRITE disease_context SELECT 'x', 'y'")
    assert store.read("disease_context").first().disease_id == "D"


def test_cli_binds_query_parameters(spark, source, output):
    source_dir = source(
        literature_evidence=[
            {"lit_id": "a=b", "year": 2020},
            {"lit_id": "c", "year": 2021},
        ]
    )
    query = "SELECT year FROM literature_evidence WHERE lit_id = :id AND year > :since"
    arguments = [
        "run_sql",
        "--source",
        source_dir,
        "--output",
        output,
        "--save-as",
        "found",
        "--query",
        query,
    ]
    assert cli.main([*arguments, "--parameters", "id=a=b", "since=2000"], spark) == 0
    assert Store(spark, None, output).read("found").collect() == [(2020,)]
