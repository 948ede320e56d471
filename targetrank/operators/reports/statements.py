"""Format literature and stored evidence lists as deduplicated, readable statements."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.lists import distinct_ignoring_case, non_null_array
from targetrank.functions.text import (
    contains_any,
    concat_text,
    strip_bullets,
    trim_to_null,
    two_decimals,
    to_integer_string,
)
from targetrank.operators.joins import lookup, tiled_join
from targetrank.operators.ordering import first_per_key, add_row_numbers
from targetrank.runtime import materialize_as_parquet

# Lowercase phrases that mark an evidence item as purely numeric, or as a hypothesis.
NUMERIC_PHRASES = [
    "curated liver evidence tier score",
    "mean |log2fc|",
    "clinical correlation r",
    "high-confidence perturbation studies",
    "geneformer-like score",
]
HYPOTHESIS_PHRASES = [
    "[model",
    "[predicted",
    "[inferred",
    "model-integrated",
    "model inferred",
    "hypothesis",
    "predicted association",
    "cohort-associated",
    "observational",
    "correlative",
]


class LiteratureIndex(NamedTuple):
    """Literature ``rows`` indexed by the join key ``shelf``, with ``readers`` mapping each target to one key.

    A target with literature is keyed by its id. A target without any falls back to its symbol key,
    which covers the literature of all targets with that symbol. Processing runs once per key,
    regardless of how many targets share a symbol.
    """

    rows: DataFrame
    readers: DataFrame


def build_literature_index(literature: DataFrame, master: DataFrame) -> LiteratureIndex:
    """Build a :class:`LiteratureIndex` keyed by target id, with the symbol as a fallback."""
    id_key_expr = "'id ' || ncrna_id AS shelf"
    symbol_key_expr = "'symbol ' || symbol AS shelf"
    literature = literature.filter("ncrna_id IS NOT NULL")
    cited_targets = literature.selectExpr("ncrna_id", "true AS owns").distinct()
    targets = materialize_as_parquet(
        cited_targets.join(master.select("ncrna_id", "symbol"), "ncrna_id", "full")
    )
    fallback_targets = targets.filter("owns IS NULL AND symbol IS NOT NULL").selectExpr(
        "ncrna_id", symbol_key_expr
    )
    source_targets = targets.filter("owns").selectExpr("ncrna_id", symbol_key_expr)
    source_targets = lookup(
        source_targets,
        fallback_targets.select("shelf").distinct(),
        ["shelf"],
        "left_semi",
    )
    return LiteratureIndex(
        literature.selectExpr("*", id_key_expr).union(
            lookup(literature, source_targets, ["ncrna_id"], "inner")
        ),
        targets.filter("owns")
        .selectExpr("ncrna_id", id_key_expr)
        .union(fallback_targets),
    )


def build_cited_statements(index: LiteratureIndex) -> DataFrame:
    """Return non-empty statements with citations, deduplicated per index key by lowest ``lit_id``."""
    citation = F.concat_ws(
        "; ",
        concat_text("PMID ", trim_to_null("pubmed_id")),
        F.col("year").cast("string"),
        concat_text("score ", two_decimals(F.col("confidence_score"))),
    )
    statement = concat_text(
        "[Literature-backed] ",
        F.nullif(strip_bullets("statement"), F.lit("")),
        F.coalesce(concat_text(" (", F.nullif(citation, F.lit("")), ")"), F.lit("")),
    )
    statements = index.rows.select("shelf", "lit_id", statement.alias("statement"))
    deduplicated = first_per_key(
        statements, ["shelf", F.lower("statement")], ["lit_id"]
    )
    return deduplicated.filter("statement IS NOT NULL")


def build_literature_statements(index: LiteratureIndex) -> DataFrame:
    """Return one row per target and cited statement, with ``position`` ordered by ``lit_id``."""
    numbered_statements = add_row_numbers(
        build_cited_statements(index), ["shelf"], ["lit_id"]
    )
    return tiled_join(numbered_statements, index.readers, ["shelf"]).select(
        "ncrna_id", "position", "lit_id", "statement"
    )


def build_quantitative_statements() -> Column:
    """Format a stored score's metrics as an array of short statements, skipping nulls."""
    return non_null_array(
        concat_text(
            "Curated liver evidence tier score = ", two_decimals(F.col("curated_score"))
        ),
        concat_text("Mean |log2FC| = ", two_decimals(F.col("mean_abs_log2fc"))),
        concat_text(
            "Clinical correlation r = ", two_decimals(F.col("mean_clinical_r"))
        ),
        concat_text(
            to_integer_string(F.col("n_high_conf_perts")),
            " high-confidence perturbation studies",
        ),
        concat_text(
            "Geneformer-like score = ", two_decimals(F.col("gf_geneformer_like_score"))
        ),
    )


def with_split_evidence(scores: DataFrame) -> DataFrame:
    """Split the ``top_evidence`` array into ``supported`` and ``inferred``, dropping numeric items."""

    def is_qualitative(item: Column) -> Column:
        return (item != "") & ~contains_any(F.lower(item), NUMERIC_PHRASES)

    def is_hypothesis(item: Column) -> Column:
        return contains_any(F.lower(item), HYPOTHESIS_PHRASES)

    items = distinct_ignoring_case(
        F.filter(F.transform("top_evidence", strip_bullets), is_qualitative)
    )
    evidence_columns = {
        "supported": F.filter("_items", lambda item: ~is_hypothesis(item)),
        "inferred": F.filter("_items", is_hypothesis),
    }
    return (
        scores.withColumn("_items", items).withColumns(evidence_columns).drop("_items")
    )
