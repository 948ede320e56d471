"""Compare stored baseline scores with recomputed scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import round_half_up, to_aliased_columns
from targetrank.operators.joins import union_by_name
from targetrank.operators.ordering import add_dense_ranks, first_per_key
from targetrank.operators.reports.scores import normalize_tier
from targetrank.runtime import materialize
from targetrank.schemas import SCOPE_KEY, TARGET_SCOPE_KEY


def compare_scores(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return one row per target and scope scored in either input, marked ``rescored``, ``new`` or ``stale``.

    Stored scores are deduplicated to the latest record. Ranks cover only the rescored targets in each scope,
    so added and removed targets do not cause rank changes.
    """
    valid_scores = stored.dropna(subset=[*TARGET_SCOPE_KEY, "translational_score"])
    old_scores = first_per_key(
        valid_scores, TARGET_SCOPE_KEY, [F.desc_nulls_last("scored_date"), "score_id"]
    ).select(
        *TARGET_SCOPE_KEY,
        *to_aliased_columns(
            {"old_score_id": "score_id", "old_score": "translational_score"}
        ),
        normalize_tier("confidence_tier").alias("old_tier"),
    )
    new_scores = recomputed.select(
        *TARGET_SCOPE_KEY,
        *to_aliased_columns(
            {
                "new_score": round_half_up("translational_score", 4),
                "new_tier": "confidence_tier",
            }
        ),
    )
    status_expr = "CASE WHEN old_tier IS NULL THEN 'new' WHEN new_tier IS NULL THEN 'stale' ELSE 'rescored' END"
    joined = materialize(
        old_scores.join(new_scores, TARGET_SCOPE_KEY, "full").withColumn(
            "status", F.expr(status_expr)
        )
    )
    ranked = add_dense_ranks(
        joined.filter("status = 'rescored'"),
        SCOPE_KEY,
        {"old_rank": "old_score", "new_rank": "new_score"},
    )
    return union_by_name([ranked, joined.filter("status != 'rescored'")]).selectExpr(
        *TARGET_SCOPE_KEY,
        "status",
        "old_score_id",
        "old_score",
        "new_score",
        "new_score - old_score AS score_change",
        "old_tier",
        "new_tier",
        "old_tier != new_tier AS tier_changed",
        "old_rank",
        "new_rank",
        "old_rank - new_rank AS rank_change",
    )
