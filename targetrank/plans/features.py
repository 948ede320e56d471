"""Jobs that compute features from stored evidence and build the feature matrix used for scoring."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.operators import (
    coherence,
    expression,
    features,
    matrix,
    registration,
    uploads,
)
from targetrank.operators.scopes import Scopes
from targetrank.runtime import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    repartition_if_small,
)
from targetrank.schemas import TARGET_SCOPE_KEY
from targetrank.sources.matrices import Matrices
from targetrank.store import Store


class EvidenceSource(NamedTuple):
    """A scope-independent evidence source, defined by its feature ``columns`` and ``load`` function."""

    columns: Collection[str]
    load: Callable[[Store], DataFrame]


def _make_table_loader(
    table: str, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[Store], DataFrame]:
    return lambda store: transform(store.read(table, optional=True))


def _load_bindings(store: Store) -> DataFrame:
    if store.has("binding_features"):
        return store.read("binding_features")
    return uploads.get_latest_bindings(store.read("sheet_rows", optional=True))


def _load_cohort_summaries(store: Store) -> DataFrame:
    gene_stats_df = expression.summarise_genes(
        Matrices(store.read("cohort_lines")).rows()
    )
    return expression.summarise_by_symbol(
        gene_stats_df, registration.symbol_map(store.read("sheet_rows", optional=True))
    )


SOURCES_KEYED_BY_ID = [
    EvidenceSource(
        features.TRACTABILITY_FORMULAS,
        _make_table_loader("ncrna_master", features.tractability_features),
    ),
    EvidenceSource(
        features.PERTURBATION_FORMULAS,
        _make_table_loader("perturbation_evidence", features.perturbation_features),
    ),
    EvidenceSource(
        features.CLINICAL_FORMULAS,
        _make_table_loader("clinical_links", features.clinical_features),
    ),
    EvidenceSource(
        features.PATHWAY_FORMULAS,
        _make_table_loader("pathway_links", features.pathway_features),
    ),
    EvidenceSource(
        features.LITERATURE_FORMULAS,
        _make_table_loader("literature_evidence", features.literature_features),
    ),
    EvidenceSource(
        features.EFFECT_FORMULAS,
        _make_table_loader("downstream_effects", features.effect_features),
    ),
    EvidenceSource(uploads.BINDING_SIGNALS, _load_bindings),
]
SOURCES_KEYED_BY_SYMBOL = [
    EvidenceSource(
        features.CURATED_FORMULAS,
        _make_table_loader("curated_targets", features.curated_features),
    ),
    EvidenceSource(
        uploads.PANCANCER_COLUMNS,
        _make_table_loader("sheet_rows", features.pancancer_features),
    ),
]
COHORT_SUMMARY_SOURCE = EvidenceSource(
    expression.SUMMARY_COLUMNS, _load_cohort_summaries
)


def build_expression_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate expression evidence by target and scope, and overwrite the ``expression_features`` table."""
    store = Store(spark, source, output)
    evidence_df = store.read("expression_evidence")
    if evidence_df.isEmpty():
        raise InvalidInput("there is no expression evidence to build features from")
    return store.replace(
        "expression_features", features.expression_features(evidence_df)
    )


def cohort_summary_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the eight count matrix summary statistics, with one row per gene symbol."""
    return _load_cohort_summaries(Store(spark, source, output))


def expression_features_direct(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the fallback expression features, which count every row as a study."""
    evidence_df = Store(spark, source, output).read("expression_evidence")
    return features.aggregate_direct_expression_features(evidence_df)


def tractability_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute druggability features for each target with a tractability assessment."""
    return features.tractability_features(
        Store(spark, source, output).read("ncrna_master")
    )


def perturbation_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise the perturbation experiments of each target."""
    return features.perturbation_features(
        Store(spark, source, output).read("perturbation_evidence")
    )


def clinical_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise the clinical correlations of each target."""
    return features.clinical_features(
        Store(spark, source, output).read("clinical_links")
    )


def pathway_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise the pathway links of each target."""
    return features.pathway_features(Store(spark, source, output).read("pathway_links"))


def literature_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise the literature statements and papers about each target."""
    return features.literature_features(
        Store(spark, source, output).read("literature_evidence")
    )


def effect_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count each target's improving and worsening downstream effects."""
    return features.effect_features(
        Store(spark, source, output).read("downstream_effects")
    )


def curated_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate curated records into the highest evidence tier score and flags per symbol."""
    return features.curated_features(
        Store(spark, source, output).read("curated_targets")
    )


def pancancer_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the latest pan-cancer expression summary for each symbol."""
    return features.pancancer_features(
        Store(spark, source, output).read("sheet_rows", optional=True)
    )


def study_quality(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each study's evidence quality from its modality, model system, specificity and replicates."""
    studies_df = Store(spark, source, output).read("perturbation_evidence")
    return coherence.with_evidence_quality(studies_df).select(
        "pert_id", "evidence_quality"
    )


def study_coherence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score how well each study matches its target's expected biology."""
    return _load_scored_studies(Store(spark, source, output)).drop("effect")


def study_contradictions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag conflicting study results and compute the contradiction penalty per target and setting."""
    summary_df = coherence.summarise_studies(
        _load_scored_studies(Store(spark, source, output))
    )
    return summary_df.select(*coherence.SETTING_KEY, *coherence.CONTRADICTION_COLUMNS)


def target_coherence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate studies into one perturbation biology score per target and setting."""
    summary_df = coherence.summarise_studies(
        _load_scored_studies(Store(spark, source, output))
    )
    return summary_df.select(*coherence.SETTING_KEY, *coherence.FEATURE_COLUMNS)


def scope_coherence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each target's coherence features for every scope that its studies match."""
    store = Store(spark, source, output)
    studies_df, scopes = run_concurrently(
        spark,
        lambda: _load_scored_studies(store),
        lambda: Scopes(store.read("expression_evidence")),
    )
    return coherence.aggregate_scope_features(studies_df, scopes)


def build_feature_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    disease_id: str | None = None,
    context_id: str | None = None,
    stored_features: bool = False,
    cohort_summary: bool = False,
) -> DataFrame:
    """Join all evidence into one row of features and risk indicators per target and scope.

    ``cohort_summary`` adds the eight columns of ``cohort_summary_features``, which requires reading all
    count matrices.
    """
    store = Store(spark, source, output)
    return assemble_matrix(
        store, None, disease_id, context_id, stored_features, cohort_summary
    )


def assemble_matrix(
    store: Store,
    requested_features: Collection[str] | None,
    disease_id: str | None = None,
    context_id: str | None = None,
    stored_features: bool = False,
    cohort_summary: bool = False,
    evidence_df: DataFrame | None = None,
) -> DataFrame:
    """Build the feature matrix, pruning unneeded sources and columns if ``requested_features`` is given.

    The matrix covers the scopes in the expression evidence, filtered by ``disease_id`` or ``context_id``.
    If both are given, it covers that scope even if it has no evidence. Only ``ncrna_master`` must exist.
    ``stored_features`` reads the expression features from their stored table and computes fallback
    features for any missing scopes. ``evidence_df`` overrides the stored expression evidence.
    """
    if evidence_df is None:
        evidence_df = store.read("expression_evidence", optional=True)
    scope_filters = {"disease_id": disease_id, "context_id": context_id}
    for name, value in scope_filters.items():
        if value is not None:
            evidence_df = evidence_df.filter(F.col(name) == value)

    def get_required_columns(columns: Collection[str]) -> list[str]:
        required = (
            columns
            if requested_features is None
            else {*requested_features, *matrix.INDICATOR_INPUTS}
        )
        return [name for name in columns if name in required]

    def load_sources(join_key: str, sources: list[EvidenceSource]) -> list[DataFrame]:
        return [
            src.load(store).select(join_key, *get_required_columns(src.columns))
            for src in sources
            if get_required_columns(src.columns)
        ]

    def build_target_features() -> DataFrame:
        symbol_sources = (
            [*SOURCES_KEYED_BY_SYMBOL, COHORT_SUMMARY_SOURCE]
            if cohort_summary
            else SOURCES_KEYED_BY_SYMBOL
        )
        targets_df = matrix.target_features(
            store.read("ncrna_master"),
            load_sources("ncrna_id", SOURCES_KEYED_BY_ID),
            load_sources("symbol", symbol_sources),
        )
        return repartition_if_small(materialize(targets_df), "ncrna_id")

    def resolve_scopes() -> Scopes:
        if None in scope_filters.values():
            return Scopes(evidence_df)
        return Scopes(
            store.spark.range(1).withColumns(
                {k: F.lit(v) for k, v in scope_filters.items()}
            )
        )

    def build_scope_coherence() -> tuple[Scopes, DataFrame]:
        scopes, studies_df = run_concurrently(
            store.spark, resolve_scopes, lambda: _load_scored_studies(store)
        )
        return scopes, materialize_as_parquet(
            coherence.aggregate_scope_features(studies_df, scopes)
        )

    def build_scope_expression() -> DataFrame:
        if not stored_features:
            expression_df = features.expression_features(evidence_df)
        elif store.has("expression_features"):
            expression_df = features.fill_missing_expression_features(
                store.read("expression_features"), evidence_df
            )
        else:
            expression_df = features.aggregate_direct_expression_features(evidence_df)
        return materialize_as_parquet(
            expression_df.select(
                *TARGET_SCOPE_KEY, *get_required_columns(features.EXPRESSION_FORMULAS)
            )
        )

    targets_df, (scopes, coherence_df), expression_df = run_concurrently(
        store.spark,
        build_target_features,
        build_scope_coherence,
        build_scope_expression,
    )
    return matrix.feature_matrix(targets_df, scopes, [expression_df, coherence_df])


def _load_scored_studies(store: Store) -> DataFrame:
    return coherence.score_studies(
        store.read("perturbation_evidence", optional=True),
        store.read("expected_biology", optional=True),
    )
