"""Test helpers for building small corpora with edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "count",
    "score",
    "kept",
    "start",
    "words",
    "fingerprint",
    "name",
    "row",
    "task",
    "rule",
    "a.b",
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible string of random pseudo-words."""
    rng = random.Random(seed)
    syllables = ["ta", "re", "mi", "son", "del", "ku", "ver", "na", "ing", "ol"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema of the form ``name type, name type``."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, columns)))), schema)


def make_documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """The texts, with a row without id, a repeated row, a repeated id and clashing columns added."""
    rows = list(texts.items())
    rows += [
        (None, "a row without id"),
        *rows[:1],
        *((doc_id, None) for doc_id, _ in rows[-1:]),
    ]
    return table(spark, rows, "doc_id bigint, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    )


def empty_documents(spark: SparkSession) -> DataFrame:
    return table(spark, [], "doc_id bigint, text string")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def has_python_step(spark: SparkSession, action) -> bool:
    """Return whether any physical plan executed by ``action`` contains a Python operator."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).count()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    plans = "".join(
        status_store.execution(i).get().physicalPlanDescription() for i in execution_ids
    )
    return any(operator in plans for operator in ("EvalPython", "InPandas", "InArrow"))
