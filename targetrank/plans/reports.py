"""Jobs that build rankings, shortlists and dossiers from the stored scores and evidence."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.functions.lists import json_list
from targetrank.functions.text import shorten
from targetrank.operators.joins import lookup
from targetrank.operators.reports import dossiers, effects, ranking, scores, statements
from targetrank.operators.reports.ranking import (
    BASELINE_SCORE,
    GF_SCORE,
    RANK_COLUMNS,
    ScoreFilter,
)
from targetrank.runtime import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    repartition_if_small,
)
from targetrank.schemas import SCOPE_KEY, TARGET_SCOPE_KEY, TIERS, constant_table
from targetrank.sources.sheets import parse_records
from targetrank.store import Store

log = logging.getLogger(__name__)

_ID_COLUMNS = [*SCOPE_KEY, "symbol", "ncrna_id", "score_id"]
_FLAG_COLUMNS = ["has_curated_evidence", "has_supported_evidence"]
_CURATION_COLUMNS = ["top_driver", "curated_tiers", "contradictions"]


def enriched_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Enrich the stored scores with master table attributes, parsed lists, tiers and evidence flags."""
    store = Store(spark, source, output)
    return _with_evidence_flags(store, _read_repartitioned_scores(store)).select(
        "score_id",
        *TARGET_SCOPE_KEY,
        "symbol",
        "biotype",
        "transcript_count",
        "conservation_score",
        BASELINE_SCORE,
        GF_SCORE,
        "tier",
        *scores.LISTS,
        *_FLAG_COLUMNS,
    )


def score_facets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    display_names: Mapping[str, str] = scores.DISPLAY_NAMES,
) -> DataFrame:
    """List the tiers, diseases and contexts by which the stored scores can be filtered."""
    return scores.build_facets(
        Store(spark, source, output).read("prior_scores"), display_names
    )


def rank_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    disease_id: str | None = None,
    context_id: str | None = None,
) -> DataFrame:
    """Rank each scope's symbols by baseline and GF score, and report the change in rank.

    Exports ``ranking``, partitioned by scope and sorted by position.
    """
    store = Store(spark, source, output)
    filtered_scores = ScoreFilter(disease_id=disease_id, context_id=context_id).of(
        _with_evidence_flags(store)
    )
    ranked = materialize(
        _select_ranking_columns(
            ranking.rank_scores(
                ranking.select_best_per_symbol(filtered_scores, _FLAG_COLUMNS)
            )
        )
    )
    _export_ranking(store, "ranking", ranked)
    return ranked


def rank_filtered_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tiers: Sequence[str] = TIERS[:2],
    disease_id: str | None = None,
    context_id: str | None = None,
    curated_only: bool = True,
    supported_only: bool = True,
    sort_by: str = BASELINE_SCORE,
) -> DataFrame:
    """Rank only well-supported targets. Filters are applied before ranking, so the ranks have no gaps."""
    score_filter = ScoreFilter(
        tiers, disease_id, context_id, curated_only, supported_only
    )
    filtered_scores = score_filter.of(
        _with_evidence_flags(Store(spark, source, output))
    )
    ranked = ranking.rank_scores(
        ranking.select_best_per_symbol(filtered_scores, sort_by=sort_by), sort_by
    )
    return ranked.select(
        *SCOPE_KEY, "symbol", "score_id", "tier", "position", *RANK_COLUMNS
    )


def ranking_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tiers: Sequence[str] = (),
    disease_id: str | None = None,
    context_id: str | None = None,
    curated_only: bool = False,
    supported_only: bool = False,
    sort_by: str = GF_SCORE,
) -> DataFrame:
    """Compute summary metrics for each scope's ranking. Accepts the same filters as a ranking."""
    score_filter = ScoreFilter(
        tiers, disease_id, context_id, curated_only, supported_only
    )
    candidates = ranking.select_best_per_symbol(
        score_filter.of(_with_evidence_flags(Store(spark, source, output))),
        _FLAG_COLUMNS,
        sort_by,
    )
    return ranking.summary(ranking.with_ranks(candidates), sort_by)


def shortlist_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: Sequence[str] = (),
    limit: int = 3,
    tiers: Sequence[str] = (),
    disease_id: str | None = None,
    context_id: str | None = None,
    curated_only: bool = False,
    supported_only: bool = False,
    sort_by: str = GF_SCORE,
) -> DataFrame:
    """Compare each scope's top-ranked targets, or the given ``symbols``, and export the shortlist."""
    store = Store(spark, source, output)
    score_filter = ScoreFilter(
        tiers, disease_id, context_id, curated_only, supported_only
    )
    candidates = ranking.select_best_per_symbol(
        ranking.with_leading_component(_filter_scores(store, score_filter)),
        ["top_driver"],
        sort_by,
    )
    selected = ranking.rank_scores(candidates, sort_by).filter(
        _is_shortlisted(symbols, limit)
    )
    return _export_shortlist(store, "shortlist", selected)


def build_review_pack(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: Sequence[str] = (),
    limit: int = 3,
    tiers: Sequence[str] = TIERS[:2],
    disease_id: str | None = None,
    context_id: str | None = None,
    curated_only: bool = False,
    supported_only: bool = True,
    sort_by: str = GF_SCORE,
) -> DataFrame:
    """Build the ranking, summary metrics, shortlist and dossiers from one set of filtered scores.

    Returns one dossier per ranked target with its scope's metrics. ``symbols`` selects the shortlist
    and the dossiers without affecting ranks or metrics. Exports ``review_ranking`` and ``review_shortlist``,
    and logs a warning if the filtered scores are empty or lack any requested symbol.
    """
    store = Store(spark, source, output)
    score_filter = ScoreFilter(
        tiers, disease_id, context_id, curated_only, supported_only
    )
    candidates = _select_dossier_candidates(
        score_filter.of(_with_evidence_flags(store, _read_repartitioned_scores(store))),
        sort_by,
        _FLAG_COLUMNS,
    )
    ranked = materialize(ranking.rank_scores(candidates, sort_by))
    selected = ranked.filter(F.col("symbol").isin(list(symbols))) if symbols else ranked
    selected = selected.withColumn("shortlisted", _is_shortlisted(symbols, limit))

    def warn_on_missing_results() -> None:
        if ranked.isEmpty():
            log.warning("no stored score passes the filters: %s", score_filter)
        matched_rows = selected.select("symbol").distinct().collect() if symbols else []
        if missing := set(symbols) - {row.symbol for row in matched_rows}:
            log.warning("the view lacks these symbols: %s", ", ".join(sorted(missing)))

    dossier_rows, *_ = run_concurrently(
        spark,
        lambda: _with_dossiers(store, selected, _load_target_lists(store, selected)),
        lambda: _export_ranking(
            store, "review_ranking", _select_ranking_columns(ranked)
        ),
        lambda: _export_shortlist(
            store, "review_shortlist", selected.filter("shortlisted")
        ),
        warn_on_missing_results,
    )
    metrics = ranking.summary(ranked, sort_by)
    ranking_columns = [
        "tier",
        "position",
        *RANK_COLUMNS,
        "shortlisted",
        *metrics.drop(*SCOPE_KEY).columns,
    ]
    return lookup(dossier_rows, metrics, SCOPE_KEY).select(
        *_ID_COLUMNS, *ranking_columns, *_CURATION_COLUMNS, *dossiers.LIST_COLUMNS
    )


def score_breakdown(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Unpivot each stored score into fourteen component rows."""
    return scores.build_breakdown(Store(spark, source, output).read("prior_scores"))


def score_provenance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Trace each stored GF component to its input feature values.

    Exports ``provenance_columns``, which shows whether each feature is present in the score table.
    """
    store = Store(spark, source, output)
    stored_columns = store.read_as_stored("prior_scores").columns
    features = dict.fromkeys(
        name for names in scores.PROVENANCE_FEATURES.values() for name in names
    )
    feature_presence = [(name, name in stored_columns) for name in features]
    store.export_csv(
        "provenance_columns",
        constant_table(spark, feature_presence, "feature string, stored boolean"),
    )
    return scores.build_provenance(store.read("prior_scores"))


def quantitative_support(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise the quantitative evidence for each stored score in up to five short sentences."""
    stored = Store(spark, source, output).read("prior_scores")
    return stored.select(
        "score_id", statements.build_quantitative_statements().alias("statements")
    )


def classify_effects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each downstream effect as directly supported, inferred or unspecified."""
    classified = effects.classify_effects(
        Store(spark, source, output).read("downstream_effects")
    )
    return classified.select(
        "effect_id", "ncrna_id", "evidence_type", "evidence_class", "display_name"
    )


def literature_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Format each target's literature as deduplicated statements with citations."""
    return statements.build_literature_statements(
        _load_literature_index(Store(spark, source, output))
    )


def split_top_evidence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split each stored evidence list into supported findings and hypotheses."""
    scores_with_evidence = _read_scores_with_evidence_list(Store(spark, source, output))
    return statements.with_split_evidence(scores_with_evidence).select(
        "score_id", "supported", "inferred"
    )


def mechanism_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Generate one sentence per distinct downstream mechanism, qualified by the strength of its evidence."""
    return effects.build_mechanism_statements(
        Store(spark, source, output).read("downstream_effects")
    )


def evidence_status(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the supported, hypothetical and unspecified evidence for each stored score."""
    store = Store(spark, source, output)
    stored_effects = store.read("downstream_effects", optional=True)
    return dossiers.count_evidence_by_status(
        _read_scores_with_evidence_list(store),
        _load_literature_index(store),
        stored_effects,
    )


def target_dossiers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: Sequence[str] = (),
    tiers: Sequence[str] = (),
    disease_id: str | None = None,
    context_id: str | None = None,
    curated_only: bool = False,
    supported_only: bool = False,
    sort_by: str = GF_SCORE,
) -> DataFrame:
    """Build a dossier per ranked target with separate literature, quantitative, hypothesis and mechanism lists.

    If ``symbols`` is given, evidence is loaded only for those targets, and they keep their original ranks.
    """
    store = Store(spark, source, output)
    score_filter = ScoreFilter(
        tiers, disease_id, context_id, curated_only, supported_only
    )

    def rank_candidates() -> DataFrame:
        return ranking.with_ranks(
            _select_dossier_candidates(
                _filter_scores(store, score_filter, _read_repartitioned_scores(store)),
                sort_by,
            )
        )

    if symbols:
        targets = materialize(
            rank_candidates().filter(F.col("symbol").isin(list(symbols)))
        )
        evidence_lists = _load_target_lists(store, targets)
    else:
        targets, evidence_lists = run_concurrently(
            spark, rank_candidates, lambda: _load_target_lists(store)
        )
    dossier_rows = _with_dossiers(store, targets, evidence_lists)
    return dossier_rows.select(
        *_ID_COLUMNS,
        "tier",
        "biotype",
        *RANK_COLUMNS,
        *_CURATION_COLUMNS,
        *dossiers.LIST_COLUMNS,
    )


def phenotype_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    disease_id: str | None = None,
    context_id: str | None = None,
    phenotype: str | None = None,
    direction: str | None = None,
    biotype: str | None = None,
    limit: int = 50,
    one_per_symbol: bool = True,
) -> DataFrame:
    """List and export the top-scoring targets for each scope, phenotype and effect direction."""
    store = Store(spark, source, output)

    def read_filtered(table: str, **filters: str | None) -> DataFrame:
        df = store.read(table)
        for column, value in filters.items():
            if value is not None:
                df = df.filter(F.col(column) == value)
        return df

    report = materialize(
        effects.phenotype_report(
            read_filtered("prior_scores", disease_id=disease_id, context_id=context_id),
            read_filtered("ncrna_master", biotype=biotype),
            read_filtered(
                "downstream_effects",
                phenotype_category=phenotype,
                phenotype_direction=direction,
            ),
            limit,
            one_per_symbol,
        )
    )
    store.export_csv("phenotype_report", report)
    return report


def inspect_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    symbols: Sequence[str] = (),
    ncrna_id: str | None = None,
) -> DataFrame:
    """Resolve symbols against the master table and list the scores and effects of each matched target.

    ``symbols`` defaults to all curated and proposed symbols; ``ncrna_id`` disambiguates targets
    that share a symbol. Exports ``inspected_scores`` and ``inspected_effects``.
    """
    store = Store(spark, source, output)
    if symbols:
        request_rows = [(symbol, ncrna_id) for symbol in symbols]
        requests = constant_table(
            spark, request_rows, "symbol string, requested_id string"
        )
    else:
        curated = store.read("curated_targets").selectExpr(
            "symbol", "string(NULL) AS requested_id"
        )
        proposed = parse_records(
            store.read("sheet_rows"), "master_patch", ["symbol", "ncrna_id"]
        )
        requests = curated.union(proposed.drop("row_id")).filter("symbol IS NOT NULL")
    resolved = materialize_as_parquet(
        dossiers.resolve_requests(requests.distinct(), store.read("ncrna_master"))
    )
    target_ids = resolved.select("ncrna_id").distinct()
    target_scores, target_effects = (
        lookup(store.read(table, optional=True), target_ids, ["ncrna_id"], "left_semi")
        for table in ("prior_scores", "downstream_effects")
    )
    scores_export = target_scores.select(
        "score_id",
        *TARGET_SCOPE_KEY,
        *scores.BREAKDOWN_COMPONENTS.values(),
        "confidence_tier",
    )
    effects_export = target_effects.select(
        "*", *effects.describe_directions()
    ).withColumn("notes", shorten("notes", 80))
    run_concurrently(
        spark,
        lambda: store.export_csv("inspected_scores", scores_export),
        lambda: store.export_csv("inspected_effects", effects_export),
    )
    return dossiers.with_record_ids(resolved, target_scores, target_effects)


def _read_repartitioned_scores(store: Store) -> DataFrame:
    """Read the stored scores, repartitioned if small, for jobs that parse their JSON lists."""
    return repartition_if_small(store.read("prior_scores"), "score_id")


def _with_details(store: Store, stored: DataFrame | None = None) -> DataFrame:
    stored = store.read("prior_scores") if stored is None else stored
    return scores.with_details(stored, store.read("ncrna_master"))


def _with_evidence_flags(store: Store, stored: DataFrame | None = None) -> DataFrame:
    tables = ["curated_targets", "downstream_effects", "literature_evidence"]
    evidence = [store.read(name, optional=True) for name in tables]
    return scores.with_evidence_flags(_with_details(store, stored), *evidence)


def _filter_scores(
    store: Store, score_filter: ScoreFilter, stored: DataFrame | None = None
) -> DataFrame:
    """Apply ``score_filter`` to the scores, reading the evidence tables only if it needs the evidence flags."""
    return score_filter.of(
        (
            _with_evidence_flags
            if score_filter.curated_only or score_filter.supported_only
            else _with_details
        )(store, stored)
    )


def _select_ranking_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        *_ID_COLUMNS,
        "tier",
        "position",
        *RANK_COLUMNS,
        "delta_display",
        BASELINE_SCORE,
        GF_SCORE,
        *_FLAG_COLUMNS,
    )


def _export_ranking(store: Store, name: str, ranked: DataFrame) -> None:
    with_scope = ranked.withColumn("scope", F.concat_ws("-", *SCOPE_KEY))
    store.export_csv(
        name, with_scope.orderBy("scope", *SCOPE_KEY, "position"), split_by=["scope"]
    )


def _is_shortlisted(symbols: Sequence[str], limit: int) -> Column:
    return (
        F.col("symbol").isin(list(symbols)) if symbols else F.col("position") <= limit
    )


def _export_shortlist(store: Store, name: str, selected: DataFrame) -> DataFrame:
    shortlist = materialize(
        ranking.with_curation(
            selected, store.read("curated_targets", optional=True)
        ).selectExpr(
            *SCOPE_KEY,
            "bigint(position) AS position",
            "symbol",
            "tier",
            *RANK_COLUMNS,
            f"round({BASELINE_SCORE}, 3) AS baseline",
            f"round(coalesce({GF_SCORE}, 0D), 3) AS gf",
            *_CURATION_COLUMNS,
        )
    )
    store.export_csv(name, shortlist.orderBy(*SCOPE_KEY, "position"))
    return shortlist


def _select_dossier_candidates(
    filtered_scores: DataFrame, sort_by: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    enriched = ranking.with_leading_component(filtered_scores)
    enriched = enriched.withColumn(
        "quantitative", statements.build_quantitative_statements()
    )
    return ranking.select_best_per_symbol(
        enriched,
        ["biotype", "top_driver", "quantitative", *scores.LISTS, *extra_columns],
        sort_by,
    )


def _load_target_lists(store: Store, targets: DataFrame | None = None) -> DataFrame:
    """Load the evidence lists for ``targets``, or for all targets by default."""
    literature_index = _load_literature_index(store)
    stored_effects = store.read("downstream_effects", optional=True)
    if targets is not None:
        target_ids = materialize_as_parquet(targets.select("ncrna_id").distinct())
        stored_effects = lookup(stored_effects, target_ids, ["ncrna_id"], "left_semi")
        target_mapping = materialize_as_parquet(
            lookup(literature_index.readers, target_ids, ["ncrna_id"], "left_semi")
        )
        literature_keys = target_mapping.select("shelf").distinct()
        literature_index = statements.LiteratureIndex(
            lookup(literature_index.rows, literature_keys, ["shelf"], "left_semi"),
            target_mapping,
        )
    return materialize(dossiers.build_target_lists(literature_index, stored_effects))


def _with_dossiers(
    store: Store, targets: DataFrame, evidence_lists: DataFrame
) -> DataFrame:
    curated = ranking.with_curation(
        targets, store.read("curated_targets", optional=True)
    )
    return dossiers.with_dossier_lists(curated, evidence_lists)


def _read_scores_with_evidence_list(store: Store) -> DataFrame:
    top_evidence = json_list(F.col("top_evidence")).alias("top_evidence")
    return _read_repartitioned_scores(store).select(
        "score_id", "ncrna_id", top_evidence
    )


def _load_literature_index(store: Store) -> statements.LiteratureIndex:
    return statements.build_literature_index(
        store.read("literature_evidence", optional=True), store.read("ncrna_master")
    )
