"""Named SQL formulas.

Features and scores are declared as ``{column: SQL expression}`` mappings. A formula may reference
columns declared earlier in the same mapping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(formulas: Mapping[str, str]) -> list[Column]:
    """Convert formulas to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{formula} AS `{name}`") for name, formula in formulas.items()]


def clip(formula: str) -> str:
    """Build SQL that clips ``formula`` to [0, 1]. Unlike ``least`` and ``greatest``, it preserves nulls."""
    return (
        f"CASE WHEN ({formula}) IS NOT NULL THEN greatest(0D, least(1D, {formula})) END"
    )


def round_half_up(formula: str, places: int) -> str:
    """Build SQL equivalent to Spark's ``round``, using slow decimal arithmetic only for near ties or large values."""
    scaled = f"({formula}) * 1e{places}"
    can_use_rint = f"abs({scaled}) < 1e11 AND abs({scaled} - rint({scaled})) < 0.499D"
    return f"if({can_use_rint}, rint({scaled}) / 1e{places} + 0D, round(double({formula}), {places}))"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Build SQL for the weighted sum of the formulas in double precision."""
    return " + ".join(
        f"{float(weight)!r}D * ({term})" for term, weight in weights.items()
    )
