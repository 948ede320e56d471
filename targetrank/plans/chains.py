"""Pipelines that orchestrate multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from targetrank.operators import features
from targetrank.operators.graph import links, structure
from targetrank.operators.graph.pagerank import pagerank
from targetrank.plans import ingest, scoring
from targetrank.plans.graph import load_graph
from targetrank.plans.stages import run_stages
from targetrank.runtime import run_concurrently, materialize, create_isolated_session
from targetrank.schemas import SCOPE_KEY, TARGET_SCOPE_KEY
from targetrank.store import Store

# The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen would fuse scores and explanations into
# larger methods that run interpreted; this limit makes Spark fall back to smaller methods for those stages.
SCORING_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def rescore_after_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load the manifest's cohorts, rebuild the expression features and publish recomputed scores.

    Rerunning an interrupted job with the same ``output`` resumes after the last completed stage.
    """
    store = Store(spark, source, output)

    def test_cohorts(run_store: Store) -> None:
        entries, registered = ingest.prepare_manifest(store, files)
        run_concurrently(
            spark,
            lambda: run_store.replace("entries", entries),
            lambda: run_store.replace("registered", registered),
        )

    def store_evidence(run_store: Store) -> None:
        ingest.store_manifest(
            store, run_store.read("entries"), run_store.read("registered")
        )

    def build_features(_: Store) -> None:
        evidence = store.read("expression_evidence")
        store.replace("expression_features", features.expression_features(evidence))

    def score(run_store: Store) -> None:
        scoring_store = Store(
            create_isolated_session(spark, SCORING_SETTINGS), store.source, store.output
        )
        scores = materialize(scoring.fresh_scores(scoring_store, stored_features=True))
        run_concurrently(
            spark,
            lambda: scoring.publish(scoring_store, scores),
            lambda: run_store.replace(
                "scores", scores.select(*TARGET_SCOPE_KEY, "symbol", *scoring.TOTALS)
            ),
        )

    run_store = run_stages(
        store, "rescore", [test_cohorts, store_evidence, build_features, score]
    )
    new_targets = (
        run_store.read("registered")
        .filter("is_new_target")
        .select("ncrna_id", "is_new_target")
    )
    return (
        run_store.read("scores")
        .join(new_targets.distinct(), "ncrna_id", "left")
        .fillna(False)
        .select(*TARGET_SCOPE_KEY, "symbol", "is_new_target", *scoring.TOTALS)
    )


def score_and_link_targets(
    spark: SparkSession, source: str, output: str | None = None, *, limit: int = 10
) -> DataFrame:
    """Publish recomputed scores and return the top targets per scope with their graph metrics.

    Exports the most likely new disease associations as ``predicted_disease_links``.
    """
    store = Store(spark, source, output)

    def score_and_publish() -> DataFrame:
        scores = scoring.fresh_scores(store)
        top_targets = scoring.best_per_scope(
            scores.select(*TARGET_SCOPE_KEY, "symbol", *scoring.TOTALS), limit
        )
        return run_concurrently(
            spark,
            lambda: materialize(top_targets),
            lambda: scoring.publish(store, scores),
        )[0]

    def analyse_graph() -> DataFrame:
        graph = load_graph(store)
        ranks, _ = run_concurrently(
            spark,
            lambda: pagerank(graph),
            lambda: store.export_csv(
                "predicted_disease_links", links.predict_disease_links(graph)
            ),
        )
        return ranks.join(structure.degrees(graph), "id").withColumnRenamed(
            "id", "ncrna_id"
        )

    top_targets, graph_metrics = run_concurrently(
        spark, score_and_publish, analyse_graph
    )
    return top_targets.join(graph_metrics, "ncrna_id").selectExpr(
        *SCOPE_KEY,
        "position",
        "ncrna_id",
        "symbol",
        "translational_score",
        "gf_geneformer_like_score",
        "confidence_tier",
        "pagerank AS graph_pagerank",
        "degree AS graph_degree",
    )
