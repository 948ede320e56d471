"""An interpretable boosted model trained on unscaled features, so every split is a threshold on the raw evidence."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.operators.joins import lookup
from targetrank.operators.ml.boosting import Boosting, partitions_for
from targetrank.operators.ml.exact_boosting import Node, fit_exact
from targetrank.operators.ml.preparation import (
    Preparation,
    as_category,
    as_number,
    categories_as_rows,
)
from targetrank.operators.ml.training_data import LABEL, Roles
from targetrank.operators.ordering import add_row_numbers
from targetrank.runtime import materialize, materialize_as_parquet

# Split threshold for one-hot encoded (0/1) inputs.
FLAG_THRESHOLD = 0.5

_NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "n_rows": pa.int64(),
        "feature": pa.string(),
        "category": pa.string(),
    }
    | dict.fromkeys(["threshold", "gain", "leaf_value"], pa.float64())
)


class TracedModel(NamedTuple):
    """A ``nodes`` table with one row per tree node, and the equivalent prediction pipeline."""

    nodes: DataFrame
    model: PipelineModel


def fit_traced_model(rows: DataFrame, roles: Roles, settings: Boosting) -> TracedModel:
    """Fit boosted trees with exact splits on all numeric features (null as 0) and all categories, however rare.

    A row goes from node k to 2k if its input is at most the ``threshold``, otherwise to 2k + 1. Ties in gain are
    broken by the lowest feature, category and threshold. Categories are indexed in Spark, so only those used in a
    split are collected to the driver, and rows are never one-hot encoded over all categories.
    """
    if roles.n_rows < 2 or roles.task != "regression":
        raise InvalidInput(
            "a traced model needs at least two rows, and labels that are not all 0 or 1"
        )
    features = sorted(roles.features)
    encoded, codes = rows, None
    if roles.categorical:
        categories = categories_as_rows(rows, roles, []).distinct()
        codes = materialize_as_parquet(
            add_row_numbers(categories, [], ["feature", "category"], "code")
        )
    for name in roles.categorical:
        feature_codes = codes.filter(F.col("feature") == name).selectExpr(
            f"category AS {name}", "code AS _code"
        )
        encoded = lookup(
            encoded.withColumn(name, F.expr(as_category(name))),
            feature_codes,
            [name],
            "inner",
        )
        encoded = encoded.drop(name).withColumnRenamed("_code", name)
    inputs = materialize(
        encoded.selectExpr(
            LABEL, f"array({', '.join(map(as_number, features))}) AS inputs"
        )
    )
    categorical_indices = [features.index(name) for name in roles.categorical]
    fitted = fit_exact(
        settings, inputs, partitions_for(roles.n_rows), categorical_indices
    )

    split_codes = {
        int(node.limit) for node in fitted.nodes if node.input in categorical_indices
    }
    split_categories = (
        sorted(codes.filter(F.col("code").isin(split_codes)).collect())
        if split_codes
        else []
    )
    category_by_code = {row.code: row.category for row in split_categories}
    categories_by_feature = {
        row.feature: [
            other.category for other in split_categories if other.feature == row.feature
        ]
        for row in split_categories
    }
    preparation = Preparation(
        {name: as_number(name) for name in roles.numeric}, categories_by_feature
    )
    vector_indices = {entry: index for index, entry in enumerate(preparation.inputs)}

    def to_record(node: Node) -> dict:
        feature = None if node.input is None else features[node.input]
        category, threshold = (
            (category_by_code[node.limit], FLAG_THRESHOLD)
            if node.input in categorical_indices
            else (None, node.limit)
        )
        return node._asdict() | {
            "feature": feature,
            "category": category,
            "threshold": threshold,
        }

    records = list(map(to_record, fitted.nodes))
    reindexed_nodes = [
        node._replace(
            input=vector_indices.get((record["feature"], record["category"])),
            limit=record["threshold"],
        )
        for node, record in zip(fitted.nodes, records)
    ]
    stages = [
        *preparation.model(rows).stages,
        fitted._replace(nodes=reindexed_nodes).stage(len(vector_indices)),
    ]
    return TracedModel(
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(records, _NODE_SCHEMA)),
        PipelineModel(stages),
    )
