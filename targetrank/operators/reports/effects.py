"""Describe downstream effects and report the targets associated with each phenotype."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.text import (
    concat_text,
    shorten,
    translate,
    trim,
    trim_to_null,
    two_decimals,
)
from targetrank.operators.joins import lookup
from targetrank.operators.ordering import first_per_key, top_k_per_key
from targetrank.schemas import SCOPE_KEY

# The evidence types in each class, mapped to their display names.
SUPPORTED_TYPES = {
    "literature": "Literature-backed",
    "curated_literature": "Literature-backed",
    "perturbation": "Direct perturbation",
    "experimental": "Experimental",
    "validated": "Validated",
    "aso": "ASO perturbation",
    "sirna": "siRNA perturbation",
    "crispri": "CRISPRi perturbation",
}
INFERRED_TYPES = {
    "observational_cohort": "Observational cohort",
    "association": "Correlative",
    "correlative": "Correlative",
    "model_inferred": "Model-integrated hypothesis",
    "heuristic": "Heuristic hypothesis",
    "computational": "Computational inference",
    "predicted": "Predicted",
    "engine_inferred": "Engine-inferred",
}
DISPLAY_NAMES = (
    SUPPORTED_TYPES | INFERRED_TYPES | {"unspecified": "Unspecified evidence"}
)

HEDGE_PREFIXES = {
    "inferred": "Suggested, not yet shown: ",
    "unspecified": "Possibly, on evidence of unclear kind: ",
}

PHENOTYPE_COLUMNS = ["phenotype_category", "phenotype_direction"]


def classify_effects(effects: DataFrame) -> DataFrame:
    """Normalize ``evidence_type`` and add its ``evidence_class`` and ``display_name``."""
    normalized_type = F.lower(trim("evidence_type"))
    evidence_type = F.col("evidence_type")
    fallback_display_name = F.expr(
        """array_join(transform(split(replace(evidence_type, '_', ' '), ' '),
            word -> upper(left(word, 1)) || substr(word, 2)), ' ')"""
    )
    return effects.withColumn(
        "evidence_type",
        F.when(~normalized_type.isin("", "nan"), normalized_type).otherwise(
            "unspecified"
        ),
    ).withColumns(
        {
            "evidence_class": F.when(evidence_type.isin(*SUPPORTED_TYPES), "supported")
            .when(evidence_type.isin(*INFERRED_TYPES), "inferred")
            .otherwise("unspecified"),
            "display_name": F.coalesce(
                translate(evidence_type, DISPLAY_NAMES), fallback_display_name
            ),
        }
    )


def get_distinct_mechanisms(effects: DataFrame) -> DataFrame:
    """Deduplicate effects by target and mechanism, keeping the lowest ``effect_id``, and add a ``claim``."""
    defaults = {
        "phenotype_category": "phenotype",
        "phenotype_direction": "",
        "target_gene": "target gene",
        "effect_direction": "",
        "effect_type": "effect",
    }
    with_defaults = classify_effects(
        effects.filter("ncrna_id IS NOT NULL")
    ).withColumns(
        {
            name: F.expr(f"coalesce(nullif({name}, ''), '{default}')")
            for name, default in defaults.items()
        }
    )
    mechanism_key = ["ncrna_id", "evidence_type", *map(F.lower, defaults)]
    claim_expr = """CASE lower(effect_direction)
            WHEN 'down' THEN 'Downregulation of this ncRNA reduces '
            WHEN 'up' THEN 'Upregulation of this ncRNA increases '
            ELSE 'Modulation of this ncRNA alters ' END
        || target_gene || ' and '
        || if(lower(phenotype_direction) IN ('improves', 'worsens'), lower(phenotype_direction), 'modulates')
        || ' ' || phenotype_category"""
    return first_per_key(with_defaults, mechanism_key, ["effect_id"]).withColumn(
        "claim", F.expr(claim_expr)
    )


def build_mechanism_statements(effects: DataFrame) -> DataFrame:
    """Build one statement per mechanism with its sources, prefixing a caveat for inferred or unspecified evidence."""
    sources = F.concat_ws(
        "; ",
        concat_text("type ", F.col("evidence_type")),
        concat_text("source ", trim_to_null("evidence_source")),
        concat_text("score ", two_decimals(F.col("evidence_score"))),
        concat_text("PMID ", trim_to_null("pubmed_id")),
        concat_text("dataset ", trim_to_null("dataset_id")),
    )
    statement = F.concat_ws(
        "",
        concat_text("[", F.col("display_name"), "] "),
        translate(F.col("evidence_class"), HEDGE_PREFIXES),
        concat_text(F.col("claim"), " (", sources, ")."),
        concat_text(" Note: ", F.expr("nullif(note, '')")),
    )
    return (
        get_distinct_mechanisms(effects)
        .withColumn("note", shorten("notes", 110))
        .select(
            "effect_id",
            "ncrna_id",
            "evidence_class",
            "claim",
            "note",
            statement.alias("statement"),
        )
    )


def describe_directions() -> list[Column]:
    """Return columns with human-readable descriptions of ``effect_direction`` and ``phenotype_direction``."""
    return [
        F.expr(
            """CASE lower(effect_direction) WHEN 'down' THEN 'Seen when the ncRNA is silenced'
                WHEN 'up' THEN 'Seen when the ncRNA is boosted'
                ELSE 'Unclear whether the ncRNA was silenced or boosted' END AS modulation_reading"""
        ),
        F.expr(
            """CASE lower(phenotype_direction) WHEN 'improves' THEN 'The phenotype gets better'
                WHEN 'worsens' THEN 'The phenotype gets worse'
                ELSE 'No clear change in the phenotype' END AS phenotype_reading"""
        ),
    ]


def phenotype_report(
    scores: DataFrame,
    master: DataFrame,
    effects: DataFrame,
    limit: int = 50,
    one_per_symbol: bool = True,
) -> DataFrame:
    """Return the top-scoring targets with a matching effect for each scope, phenotype and direction.

    Only a target's top scores and top effects can appear in the report, so both sides are filtered to
    those before the join.
    """
    by_score = F.desc_nulls_last("translational_score")
    by_evidence = F.desc_nulls_last("evidence_score")
    per_target_limit = 1 if one_per_symbol else limit
    valid_scores = scores.dropna(subset=["ncrna_id", *SCOPE_KEY]).select(
        "ncrna_id", *SCOPE_KEY, "score_id", "translational_score", "confidence_tier"
    )
    valid_effects = effects.dropna(subset=["ncrna_id", "phenotype_category"]).filter(
        "phenotype_direction IN ('improves', 'worsens', 'mixed', 'neutral')"
    )
    top_scores = top_k_per_key(
        valid_scores, ["ncrna_id", *SCOPE_KEY], [by_score, "score_id"], per_target_limit
    )
    top_effects = top_k_per_key(
        valid_effects,
        ["ncrna_id", *PHENOTYPE_COLUMNS],
        [by_evidence, "effect_id"],
        per_target_limit,
    )
    targets = master.select("ncrna_id", "symbol", "biotype")
    candidates = (
        top_effects.withColumn("note_snippet", shorten("notes", 80))
        .drop("position")
        .transform(lookup, targets, ["ncrna_id"], "inner")
        .transform(lookup, top_scores.drop("position"), ["ncrna_id"], "inner")
    )
    report_key = [*SCOPE_KEY, *PHENOTYPE_COLUMNS]
    order = [
        by_score,
        by_evidence,
        F.asc_nulls_first("symbol"),
        "score_id",
        "effect_id",
    ]
    if one_per_symbol:
        candidates = first_per_key(candidates, [*report_key, "symbol"], order)
    return top_k_per_key(candidates, report_key, order, limit).select(
        *report_key,
        "position",
        *targets.columns,
        "translational_score",
        "confidence_tier",
        "effect_id",
        "target_gene",
        "effect_direction",
        "evidence_type",
        "evidence_score",
        "note_snippet",
    )
