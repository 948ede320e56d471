"""Build dossiers that consolidate all the data on a target into one record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.functions.lists import (
    append_missing_items,
    coalesce_to_empty_array,
    collect_ordered_list,
)
from targetrank.operators.joins import lookup
from targetrank.operators.ordering import first_per_key
from targetrank.operators.reports import statements
from targetrank.operators.reports.effects import (
    PHENOTYPE_COLUMNS,
    classify_effects,
    get_distinct_mechanisms,
)
from targetrank.schemas import SCOPE_KEY

EVIDENCE_CLASSES = ["supported", "inferred", "unspecified"]
LIST_COLUMNS = [
    "supported_evidence",
    "quantitative",
    "hypotheses",
    "supported_mechanisms",
    "unspecified_mechanisms",
    "risk_flags",
    "recommended_experiments",
]


def count_evidence_by_status(
    scores: DataFrame, literature_index: statements.LiteratureIndex, effects: DataFrame
) -> DataFrame:
    """Count the supported, hypothetical and unspecified evidence items per score and section."""
    row_counts = literature_index.rows.groupBy("shelf").agg(
        F.expr("count(*) AS n_rows")
    )
    cited_counts = (
        statements.build_cited_statements(literature_index)
        .groupBy("shelf")
        .agg(F.expr("count(*) AS n_cited"))
    )
    literature_counts = row_counts.join(cited_counts, "shelf", "left")
    count_exprs = {
        f"n_{name}": f"count_if(evidence_class = '{name}')" for name in EVIDENCE_CLASSES
    }
    class_counts = (
        classify_effects(effects)
        .groupBy("ncrna_id")
        .agg(*to_aliased_columns(count_exprs))
    )
    target_counts = lookup(
        literature_index.readers, literature_counts, ["shelf"], "inner"
    ).join(class_counts, "ncrna_id", "full")
    return (
        statements.with_split_evidence(scores)
        .selectExpr(
            "score_id",
            "ncrna_id",
            "size(supported) AS listed",
            "size(inferred) AS guessed",
        )
        .transform(lookup, target_counts, ["ncrna_id"])
        .fillna(0)
        .selectExpr(
            "score_id",
            """stack(3,
                'Top evidence', listed + n_cited, bigint(guessed), 0L,
                'Literature table', n_rows, 0L, 0L,
                'Mechanism table', n_supported, n_inferred, n_unspecified
            ) AS (section, n_supported, n_hypothesis, n_unspecified)""",
        )
    )


def build_target_lists(
    literature_index: statements.LiteratureIndex, effects: DataFrame
) -> DataFrame:
    """Collect the ``cited`` statements and distinct ``<class>_claims`` for each ``ncrna_id``.

    Rows are deduplicated before aggregation, so the arrays contain only what the dossier displays.
    """
    statement_lists = (
        statements.build_cited_statements(literature_index)
        .groupBy("shelf")
        .agg(collect_ordered_list(F.col("statement"), "lit_id").alias("cited"))
    )
    claims = get_distinct_mechanisms(effects).select(
        "ncrna_id", "evidence_class", "effect_id", "claim"
    )
    claims = first_per_key(
        claims, ["ncrna_id", "evidence_class", F.lower("claim")], ["effect_id"]
    )
    claim_aggs = [
        collect_ordered_list(
            F.when(F.col("evidence_class") == name, F.col("claim")), "effect_id"
        ).alias(f"{name}_claims")
        for name in EVIDENCE_CLASSES
    ]
    target_statements = lookup(
        literature_index.readers, statement_lists, ["shelf"], "inner"
    ).drop("shelf")
    return target_statements.join(
        claims.groupBy("ncrna_id").agg(*claim_aggs), "ncrna_id", "full"
    )


def with_dossier_lists(scores: DataFrame, target_lists: DataFrame) -> DataFrame:
    """Merge each score's evidence with its target's lists from :func:`build_target_lists`.

    Those lists are already sorted and deduplicated, which avoids re-sorting a long list for each scope.
    """
    return lookup(
        statements.with_split_evidence(scores), target_lists, ["ncrna_id"]
    ).withColumns(
        {
            "supported_evidence": append_missing_items("cited", "supported"),
            "hypotheses": append_missing_items("inferred", "inferred_claims"),
            "supported_mechanisms": coalesce_to_empty_array("supported_claims"),
            "unspecified_mechanisms": coalesce_to_empty_array("unspecified_claims"),
        }
    )


def resolve_requests(requests: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve distinct (``symbol``, ``requested_id``) pairs, matching symbols case-insensitively.

    Adds ``status``, ``n_matches`` and, for resolved requests, ``ncrna_id``.
    """
    targets = master.selectExpr("upper(symbol) AS folded", "ncrna_id")
    symbol_matches = targets.groupBy("folded").agg(
        *to_aliased_columns({"n": "count(*)", "only": "min(ncrna_id)"})
    )
    id_matches = targets.selectExpr(
        "folded", "ncrna_id AS requested_id", "true AS has_id"
    )
    return (
        requests.withColumn("folded", F.upper("symbol"))
        .transform(lookup, symbol_matches, ["folded"])
        .transform(lookup, id_matches, ["folded", "requested_id"])
        .selectExpr(
            "symbol",
            "requested_id",
            """CASE WHEN n IS NULL THEN 'missing' WHEN has_id THEN 'found'
                WHEN requested_id IS NOT NULL THEN 'id_mismatch'
                WHEN n = 1 THEN 'found' ELSE 'ambiguous' END AS status""",
            "coalesce(n, 0) AS n_matches",
            "if(status = 'found', coalesce(requested_id, only), NULL) AS ncrna_id",
        )
    )


def with_record_ids(
    resolved: DataFrame, scores: DataFrame, effects: DataFrame
) -> DataFrame:
    """Add each resolved target's ``score_ids`` (sorted by scope) and ``effect_ids`` (sorted by phenotype)."""
    score_ids = collect_ordered_list(F.col("score_id"), *SCOPE_KEY).alias("score_ids")
    effect_ids = collect_ordered_list(
        F.col("effect_id"), *PHENOTYPE_COLUMNS, "target_gene"
    ).alias("effect_ids")
    target_scores = scores.groupBy("ncrna_id").agg(score_ids)
    target_effects = effects.groupBy("ncrna_id").agg(effect_ids)
    with_ids = lookup(
        resolved, target_scores.join(target_effects, "ncrna_id", "full"), ["ncrna_id"]
    )
    return with_ids.withColumns(
        {name: coalesce_to_empty_array(name) for name in ("score_ids", "effect_ids")}
    )
