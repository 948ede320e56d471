"""Job that withdraws datasets from the evidence table and recomputes the affected scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.joins import lookup, filter_by_keys
from targetrank.operators.registration import EVIDENCE_COLUMNS
from targetrank.plans import ingest, scoring
from targetrank.runtime import run_concurrently, materialize_as_parquet
from targetrank.schemas import (
    SCOPE_KEY,
    TARGET_SCOPE_KEY,
    conform_to_schema,
    constant_table,
)
from targetrank.store import Store


def withdraw_cohorts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    datasets: Sequence[str] = (),
    replacement: str | None = None,
) -> DataFrame:
    """Withdraw datasets from the expression evidence and rescore only the affected scopes.

    By default, withdraws the manifest cohorts that fail validation. Alternatively, ``datasets`` lists the datasets
    to withdraw, and ``replacement`` is a Parquet table of evidence rows that replace the stored rows of their
    datasets. Other datasets and scopes are not written, and a scope left without evidence keeps its scores.

    Exports ``withdrawn_datasets`` and ``touched_scopes``. Returns all scores read back from the store, with their
    ``action`` and their scope's ``n_withdrawn`` row count.
    """
    store = Store(spark, source, output)
    evidence, previous_scores = (
        store.read(name, optional=True)
        for name in ("expression_evidence", "prior_scores")
    )
    new_rows = conform_to_schema(
        spark.read.parquet(replacement) if replacement else spark.range(0),
        evidence.schema,
    )
    if datasets or replacement:
        requested_ids = constant_table(
            spark, [[name] for name in datasets], "dataset_id string"
        )
        dataset_ids = materialize_as_parquet(
            requested_ids.union(new_rows.select("dataset_id")).distinct()
        )
        if not dataset_ids.filter("dataset_id IS NULL").isEmpty():
            raise InvalidInput("every replacement row needs a dataset_id")
    else:
        dataset_ids = materialize_as_parquet(
            ingest.validate_manifest(store)
            .filter("status != 'ingested'")
            .select("dataset_id")
        )

    changes = materialize_as_parquet(
        _count_evidence_changes(
            filter_by_keys(evidence, dataset_ids, "dataset_id"), new_rows
        )
    )
    totals = to_aliased_columns(
        {name: f"sum({name})" for name in ("n_withdrawn", "n_added")}
    )
    changed_datasets = changes.groupBy("dataset_id").agg(*totals)
    affected_scopes = changes.dropna().groupBy(SCOPE_KEY).agg(*totals)
    updated_evidence = lookup(
        evidence, dataset_ids, ["dataset_id"], "left_anti"
    ).unionByName(new_rows)
    scored_at, *_ = run_concurrently(
        spark,
        lambda: scoring.rescore(
            store, lookup(updated_evidence, affected_scopes, SCOPE_KEY, "left_semi")
        ),
        lambda: store.export_csv("withdrawn_datasets", changed_datasets),
        lambda: store.export_csv("touched_scopes", affected_scopes),
    )
    # Write the evidence last: a rerun detects the same changes until this write succeeds, and none afterwards.
    if not changes.isEmpty():
        store.upsert(
            "expression_evidence",
            lookup(new_rows, changed_datasets, ["dataset_id"], "left_semi"),
            cleared=changed_datasets,
        )

    scores = scoring.with_action(
        store.read("prior_scores", optional=True), previous_scores, scored_at
    )
    return lookup(scores, affected_scopes, SCOPE_KEY).selectExpr(
        "score_id",
        *TARGET_SCOPE_KEY,
        "translational_score",
        "gf_geneformer_like_score",
        "confidence_tier",
        "model_version",
        "action",
        "coalesce(n_withdrawn, 0) AS n_withdrawn",
    )


def _count_evidence_changes(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Count ``n_withdrawn`` and ``n_added`` per dataset and scope, excluding datasets whose rows are unchanged."""
    row_hash = (
        f"CAST(xxhash64(to_json(struct({', '.join(EVIDENCE_COLUMNS)}))) AS decimal(19))"
    )
    aggregations = {
        "n_withdrawn": "count_if(sign < 0)",
        "n_added": "count_if(sign > 0)",
        "balance": f"sum(sign * {row_hash})",
    }
    return (
        old_rows.selectExpr("*", "-1 AS sign")
        .unionByName(new_rows.selectExpr("*", "1 AS sign"))
        .groupBy("dataset_id", *SCOPE_KEY)
        .agg(*to_aliased_columns(aggregations))
        .withColumn(
            "differs",
            F.expr(
                "bool_or(balance != 0 OR n_withdrawn != n_added) OVER (PARTITION BY dataset_id)"
            ),
        )
        .filter("differs")
        .drop("balance", "differs")
    )
