"""Numeric tables range-partitioned by 63-bit hash key, with bulk aggregation and lookup.

The shard count scales with the number of distinct keys. Tasks send each shard one batched request of sorted
keys instead of one row per key, and stored tables are never shuffled. If a shard would receive too many keys
for one task, its requests are salted across several buckets (the ``lane`` column). Hot keys are also stored in
a separate table that is small enough to broadcast, so they never require a shard lookup.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.filesystem import resolve_arrow_filesystem
from targetrank.llm.batches import pack_binary, unpack_binary
from targetrank.llm.corpus import stage_to_storage

KEYS_PER_SHARD = 1_000_000
SHARDS_PER_TASK = 8
# Maximum number of entries to broadcast per table. Each takes 8 bytes for the key and 8 per column.
FREQUENT_KEYS = 500_000
REQUEST_SCHEMA = "sender bigint, table string, shard bigint, keys binary, values binary"
RESPONSE_SCHEMA = "sender bigint, table string, shard bigint, values binary"


class Entries(NamedTuple):
    """An array of ``keys`` with one row of ``values`` per key."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or 0 if missing. Entries must be sorted and start with the sentinel key -1."""
        indices = np.searchsorted(self.keys, lookup_keys, "right") - 1
        indices[self.keys[indices] != lookup_keys] = 0
        return indices


class ShardedTable(NamedTuple):
    """A Parquet table ``(shard, key, *columns)``. Value columns are doubles, and the first is the key's frequency."""

    folder: str
    name: str
    columns: tuple[str, ...]
    shards: int

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def schema(self) -> str:
        return (
            "key bigint, "
            + "".join(f"{name} double, " for name in self.columns)
            + "shard bigint"
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the full table as a DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path)

    def frequent(self, spark: SparkSession) -> Entries:
        """Load the hot-key entries (at most ``FREQUENT_KEYS``), prepared for :meth:`Entries.find`."""
        return self._searchable(
            spark.read.schema(self.schema)
            .parquet(f"{self.path}_frequent")
            .drop("shard")
            .toArrow()
        )

    def load(self, shard: int) -> Entries:
        """Load one shard on an executor, prepared for :meth:`Entries.find`."""
        file_system, root = resolve_arrow_filesystem(self.path)
        table_info, shard_info = file_system.get_file_info(
            [root, f"{root}/shard={shard}"]
        )
        if table_info.type == FileType.NotFound:
            raise FileNotFoundError(self.path)
        if shard_info.type == FileType.NotFound:
            return Entries(np.array([-1]), np.zeros((1, len(self.columns))))
        return self._searchable(
            pq.read_table(
                shard_info.path,
                filesystem=file_system,
                partitioning=None,
                use_threads=False,
            )
        )

    def parcels(
        self, sender: int, keys: np.ndarray, values: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Split sorted ``keys`` and their optional ``values`` rows into one request per target shard."""
        shard_ids = (keys >> 32) * self.shards >> 31
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        bounds = np.append(starts, len(keys))
        return pa.record_batch(
            {
                "sender": pa.repeat(sender, len(starts)),
                "table": pa.repeat(self.name, len(starts)),
                "shard": shard_ids[starts],
                "keys": pack_binary(keys, bounds),
                "values": (
                    pa.nulls(len(starts), pa.binary())
                    if values is None
                    else pack_binary(values, bounds)
                ),
            }
        )

    def partial_sums(
        self, entry_batches: Iterable[Entries]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate entries in bounded memory and yield requests for :func:`write_sums`. Must run in a task."""
        for batch_idx, sums in enumerate(
            _accumulate_partial_sums(entry_batches, KEYS_PER_SHARD)
        ):
            yield self.parcels(TaskContext.get().partitionId() << 32 | batch_idx, *sums)

    def lanes(self, n_request_keys: int) -> int:
        """Return the number of salt buckets each shard needs, given ``n_request_keys`` keys across all shards."""
        return max(
            1,
            math.ceil(
                n_request_keys / (self.shards * SHARDS_PER_TASK * KEYS_PER_SHARD)
            ),
        )

    def _searchable(self, rows: pa.Table) -> Entries:
        keys = np.append(-1, rows["key"])
        order = np.argsort(keys, kind="stable")
        return Entries(
            keys[order],
            np.column_stack(
                [np.append(0.0, rows[name])[order] for name in self.columns]
            ),
        )


def shards_for(n_keys: int) -> int:
    """Return the number of shards needed for ``n_keys`` distinct keys."""
    return max(1, math.ceil(n_keys / KEYS_PER_SHARD))


def write_sums(
    sent: DataFrame,
    table: ShardedTable,
    n_request_keys: int,
    finalize_fn: Callable[..., Sequence[np.ndarray]] | None = None,
) -> DataFrame:
    """Sum the requests in ``sent`` by key, write the result to ``table`` and return it.

    ``n_request_keys`` is the approximate total number of keys in the requests. Each shard's salt buckets are
    merged by tree aggregation, so per-task input does not grow with the corpus. If given, ``finalize_fn``
    derives the table's columns from the summed columns.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        columns = (
            (
                unpack_binary(batch["keys"], np.int64)[0],
                unpack_binary(batch["values"], np.float64)[0],
            )
            for batch in batches
        )
        return _accumulate_partial_sums(
            Entries(keys, values.reshape(len(keys), -1)) for keys, values in columns
        )

    def aggregate_bucket(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for sums in sum_batches(batches):
            yield table.parcels(group_key[1].as_py(), *sums)

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, values in sum_batches(batches):
            sums = dict(
                zip(table.columns, finalize_fn(*values.T) if finalize_fn else values.T)
            )
            yield pa.record_batch(
                {"key": keys, **sums, "shard": pa.repeat(group_key[0], len(keys))}
            )

    n_buckets = table.lanes(n_request_keys)
    while n_buckets > 1:
        salted_df = sent.withColumn(
            "lane", F.pmod(F.xxhash64("sender"), F.lit(n_buckets))
        )
        grouped = salted_df.repartition(
            table.shards * n_buckets, "shard", "lane"
        ).groupBy("shard", "lane")
        sent = grouped.applyInArrow(aggregate_bucket, REQUEST_SCHEMA)
        n_buckets = math.ceil(n_buckets / SHARDS_PER_TASK)
    sums_df = (
        sent.repartition(table.shards, "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, table.schema)
    )
    stored_df = stage_to_storage(
        sums_df, table.path, ["shard"], **{"parquet.enable.dictionary#key": "false"}
    )
    stage_to_storage(
        _select_hot_keys(stored_df, table.columns[0]), f"{table.path}_frequent"
    )
    return stored_df


def lookup_shard_values(
    sent: DataFrame, tables: Mapping[str, ShardedTable], n_request_keys: int
) -> DataFrame:
    """Return the stored ``values`` for the keys of each request in ``sent``, with zeros for missing keys.

    ``n_request_keys`` is an approximate upper bound on the number of keys requested from any one table.
    """

    def lookup_batches(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = tables[group_key[0].as_py()].load(group_key[1].as_py())
        for batch in batches:
            lookup_keys, bounds = unpack_binary(batch["keys"], np.int64)
            values = pack_binary(shard.values[shard.find(lookup_keys)], bounds)
            yield batch.select(["sender", "table", "shard"]).append_column(
                "values", values
            )

    bucket_counts = F.map_from_arrays(
        F.lit(list(tables)),
        F.lit([table.lanes(n_request_keys) for table in tables.values()]),
    )
    salted_df = sent.withColumn(
        "lane", F.pmod(F.xxhash64("sender"), bucket_counts[F.col("table")])
    )
    n_partitions = sum(
        table.shards * table.lanes(n_request_keys) for table in tables.values()
    )
    group_cols = ["table", "shard", "lane"]
    return (
        salted_df.repartition(n_partitions, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(lookup_batches, RESPONSE_SCHEMA)
    )


def _select_hot_keys(rows: DataFrame, frequency_col: str) -> DataFrame:
    """Select up to ``FREQUENT_KEYS`` of the most frequent repeated keys, taking only whole log-frequency bins.

    There are at most about 1,000 bins, so their counts are safe to collect to the driver.
    """
    frequency_bin = F.floor(16 * F.log2(frequency_col))
    repeated_df = rows.filter(F.col(frequency_col) > 1)
    remaining_capacity = FREQUENT_KEYS
    for bin_id, bin_size in sorted(
        repeated_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining_capacity -= bin_size
        if remaining_capacity < 0:
            return repeated_df.filter(frequency_bin > bin_id)
    return repeated_df


def _accumulate_partial_sums(
    entry_batches: Iterable[Entries], max_keys: float = math.inf
) -> Iterator[Entries]:
    """Incrementally sum entries by key, flushing when a merge reaches ``max_keys`` keys or the input ends."""
    buffer, n_unmerged = [], 0
    for entries in entry_batches:
        buffer.append(entries)
        n_unmerged += len(entries.keys)
        if n_unmerged >= KEYS_PER_SHARD:
            buffer, n_unmerged = [_sum_by_key(buffer)], 0
            if len(buffer[0].keys) >= max_keys:
                yield buffer.pop()
    if buffer:
        yield _sum_by_key(buffer) if n_unmerged else buffer[0]


def _sum_by_key(entry_batches: Sequence[Entries]) -> Entries:
    keys, values = map(np.concatenate, zip(*entry_batches))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return Entries(
        keys[starts],
        np.column_stack(
            [np.add.reduceat(column[order], starts) for column in values.T]
        ),
    )
