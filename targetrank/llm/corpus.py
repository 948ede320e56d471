"""Helpers for reading documents and staging derived tables."""

from __future__ import annotations

import pickle
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.runtime import new_scratch_path

# Applied while a table is being staged. Neither setting affects query plans or results.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_staging_lock = threading.Lock()
# Per session: the number of threads currently staging a table, and the original settings to restore.
_staging_state: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per non-null ``key``, breaking ties by greatest row hash.

    The duplicate check reads only the key column. Full rows are shuffled only if there are duplicates
    or too few non-empty partitions to keep the cluster busy.
    """
    rows = rows.filter(F.col(key).isNotNull())
    num_duplicate_keys, num_nonempty_partitions = (
        rows.select(key, F.spark_partition_id().alias("task"))
        .groupBy(key)
        .agg(F.count("*").alias("copies"), F.min("task").alias("task"))
        .agg(F.count_if(F.col("copies") > 1), F.size(F.collect_set("task")))
        .first()
    )
    if num_duplicate_keys:
        row_struct = F.struct("*")
        max_row = F.max_by(
            row_struct,
            F.struct(F.coalesce(order_by, F.lit("")), F.md5(F.to_json(row_struct))),
        )
        rows = rows.groupBy(key).agg(max_row.alias("row")).select("row.*")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if 2 * num_nonempty_partitions < parallelism
        else rows
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null text with an empty string and deduplicate by ``doc_id``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def prepare_binary_texts(documents: DataFrame) -> DataFrame:
    """Apply :func:`prepare_texts` and cast ``text`` to binary."""
    return prepare_texts(documents).withColumn("text", F.col("text").cast("binary"))


def prepare_valid_utf8_texts(documents: DataFrame) -> DataFrame:
    """Apply :func:`prepare_texts` and replace invalid UTF-8 sequences with U+FFFD."""
    return prepare_texts(documents).withColumn("text", F.make_valid_utf8("text"))


def sample_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash and add a broadcast hint. Rows should be small."""
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def stage_to_storage(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage (scratch space by default) and read them back.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection, so a
    pipeline only needs enough disk for its largest step. Text is sent to Python in small batches
    because Arrow buffers it in off-heap executor memory.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    options = {"compression": "zstd", "parquet.writer.version": "v2", **options}
    with _staging_settings(spark):
        rows.write.options(**options).parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code using cloudpickle. Workers cache it, including its state, across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def extract_normalized_words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words made of letters, digits and combining marks."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\p{M}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Catalyst would otherwise inline it into every lambda call."""
    return F.transform(F.array(value), body)[0]


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a large array literal without a JVM call per element. Stringified values must not contain spaces."""
    return F.array_remove(F.split(F.lit(" ".join(map(str, values))), " "), "").cast(
        f"array<{element_type}>"
    )


@contextmanager
def _staging_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STAGING_SETTINGS``, restoring the original settings when the last staging thread finishes."""

    def update_ref_count(delta: int) -> None:
        with _staging_lock:
            ref_count, original_settings = _staging_state.pop(
                spark, (0, {name: spark.conf.get(name) for name in STAGING_SETTINGS})
            )
            if ref_count + delta:
                _staging_state[spark] = ref_count + delta, original_settings
            for name, value in (
                STAGING_SETTINGS if ref_count + delta else original_settings
            ).items():
                spark.conf.set(name, value)

    update_ref_count(1)
    try:
        yield
    finally:
        update_ref_count(-1)
