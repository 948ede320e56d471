"""Incrementally update feature tables as evidence and uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.features import EXPRESSION_FORMULAS
from targetrank.operators.uploads import get_latest_bindings
from targetrank.schemas import TARGET_SCOPE_KEY
from targetrank.store import Store
from targetrank.streaming.feeds import start_foreach_batch


def follow_expression_features(
    evidence: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates all evidence received so far into ``expression_features``.

    Streaming aggregations do not support distinct counts, so a deduplicated branch emits one marker row,
    without measurements, per target, scope and dataset, and those rows are counted. The state is a
    few numbers per key, never a list. There is no watermark because old evidence never expires.
    """
    distinct_studies = (
        evidence.select(*TARGET_SCOPE_KEY, "dataset_id")
        .dropna(subset="dataset_id")
        .distinct()
    )
    rows = evidence.unionByName(
        distinct_studies.withColumn("study", F.lit(True)), allowMissingColumns=True
    )
    formulas = EXPRESSION_FORMULAS | {
        "n_expression_studies": "count(study)",
        "sig_rate": f"{EXPRESSION_FORMULAS['n_sig_expression_studies']} / count_if(study IS NULL)",
    }
    table_name = "expression_features"
    feature_updates = rows.groupBy(TARGET_SCOPE_KEY).agg(*to_aliased_columns(formulas))
    return start_foreach_batch(
        feature_updates,
        store,
        table_name,
        lambda batch, _batch_id: store.upsert(table_name, batch),
        every,
    )


def follow_binding_features(
    sheet_rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert uploads into ``binding_features``; a record never replaces one with a higher ``row_id``."""
    table_name = "binding_features"

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        latest = get_latest_bindings(batch)
        if store.has(table_name):
            stored = store.read(table_name).selectExpr(
                "binding_id AS stored_id", "row_id AS stored_row"
            )
            latest = latest.join(
                stored,
                F.expr("binding_id = stored_id AND row_id <= stored_row"),
                "left_anti",
            )
        store.upsert(
            table_name, latest.withColumn("last_updated", F.current_timestamp())
        )

    return start_foreach_batch(
        sheet_rows.filter("sheet = 'binding'"), store, table_name, upsert_batch, every
    )
