"""Shared scratch storage and concurrent Spark actions.

Intermediate results are stored under ``spark.checkpoint.dir``, never on an executor, so losing an
executor only requires retrying its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from targetrank.filesystem import locate

MAX_CONCURRENT_ACTIONS = 16

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()
# Paths owned by the active scratch scope: its directory, followed by the checkpoints created in the scope.
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="targetrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch storage."""
    parent = (
        scope_paths[0]
        if (scope_paths := _scratch_scope.get())
        else get_scratch_root(spark)
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories, tables and checkpoints created inside the block."""
    scope_paths = [new_scratch_path(spark, "scope")]
    token = _scratch_scope.set(scope_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in scope_paths:
            file_system, location = locate(spark, path)
            file_system.delete(location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint, unless already checkpointed."""
    if df not in _checkpoints:
        get_scratch_root(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
        if scope_paths := _scratch_scope.get():
            scope_paths.append(df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return df


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``df`` to Parquet and read it back.

    This enables column pruning and gives the planner the actual size, so it broadcasts the table
    when it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_isolated_session(
    spark: SparkSession,
    defaults: Mapping[str, str] | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session that inherits the SQL settings of ``spark`` but has its own temp views and config."""
    session = spark.newSession()
    for name, value in {
        **(defaults or {}),
        **spark.conf.getAll,
        **(overrides or {}),
    }.items():
        if name.startswith("spark.sql.") and session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose output is much larger than its input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small stored table across all cores for expensive per-row work.

    Large tables already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_partitions = (
        2 * len(df.inputFiles()) < num_cores
        and 2 * df.rdd.getNumPartitions() < num_cores
    )
    return df.repartition(num_cores, key) if has_few_partitions else df


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions, up to ``max_workers`` at a time, and return their results in order."""
    get_scratch_root(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
        return [future.result() for future in futures]
