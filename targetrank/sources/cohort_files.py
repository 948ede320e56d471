"""A Spark data source for gzip files, and tar archives of gzip files, laid out as ``<dataset_id>/<file>``.

::

    load(spark, "/deliveries", where="dataset_id = 'A' AND file_name LIKE '%.gct.gz'")

Predicates on ``dataset_id`` and ``file_name`` are pushed down: excluded cohort directories are not listed,
and excluded files and archive members are not opened.

Spark 4.1 caches a single file list per loaded DataFrame, taken from its most recently planned query. Filter
pushdown is therefore only enabled through :func:`load`, which ensures that every query pushes the same filters.
With ``spark.read.format("cohort_files")``, the source opens all files and leaves the filtering to Spark.
"""

from __future__ import annotations

import math
import operator
import posixpath
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from targetrank.filesystem import resolve_arrow_filesystem, qualify_path
from targetrank.runtime import get_parallelism
from targetrank.schemas import FILE_KEY
from targetrank.sources import archives
from targetrank.sources.archives import FileSlice

# In compressed bytes: the target maximum input per task, and the estimated cost of opening a file.
TASK_BYTES = 32 << 20
OPEN_COST_BYTES = 64 << 10
LISTING_THREADS = 16

_FIXED_FILTER = "fixed_filter"
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda value, values: value in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class CohortFilesDataSource(DataSource):
    """Reads one row per line: ``dataset_id``, ``file_name``, ``archived``, ``error``, ``line_no`` and ``line``.

    Every file also has a sentinel row with ``line_no`` 0, a null ``line`` and, if the file is corrupt, an ``error``.
    Gzip is not splittable, so whole files and archive members are assigned to partitions of roughly equal size.
    The ``tasks`` option sets the minimum number of partitions, provided there are enough files.
    """

    @classmethod
    def name(cls) -> str:
        return "cohort_files"

    def schema(self) -> StructType:
        return from_arrow_schema(archives.LINES_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        pushdown_enabled = self.options.get(_FIXED_FILTER) == "true"
        return _CohortFilesReader(
            self.options["path"].rstrip("/"),
            int(self.options.get("tasks", 1)),
            pushdown_enabled,
        )


def register(spark: SparkSession) -> None:
    """Register the data source with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(CohortFilesDataSource)


def load(spark: SparkSession, folder: str, where: Column | str = "true") -> DataFrame:
    """Read the lines under ``folder`` that match ``where``, using the session's full parallelism.

    Only ``where`` determines which files are opened. The result is safe to filter, join and reuse.
    """
    register(spark)
    reader = (
        spark.read.format(CohortFilesDataSource.name())
        .option("tasks", get_parallelism(spark))
        .option(_FIXED_FILTER, True)
    )
    # The nondeterministic predicate stops Catalyst from pushing down any later filters.
    return (
        reader.load(qualify_path(spark, folder))
        .where(where)
        .where("spark_partition_id() >= 0")
    )


class _CohortFilesReader(DataSourceReader):
    def __init__(self, folder: str, min_partitions: int, pushdown_enabled: bool):
        self._folder = folder
        self._tasks = min_partitions
        self._takes_filters = pushdown_enabled
        # Pushed-down predicates per column, each with its expected result (False if negated).
        self._conditions: dict[str, list[tuple[Filter, bool]]] = {
            column: [] for column in FILE_KEY
        }

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for spark_filter in filters:
            predicate, expected = (
                (spark_filter.child, False)
                if isinstance(spark_filter, datasource.Not)
                else (spark_filter, True)
            )
            values = getattr(predicate, "value", None)
            has_null = (
                None in values
                if isinstance(predicate, datasource.In)
                else values is None
            )
            if (
                self._takes_filters
                and type(predicate) in _COMPARISONS
                and predicate.attribute[0] in FILE_KEY
                and not has_null
            ):
                self._conditions[predicate.attribute[0]].append((predicate, expected))
            else:
                yield spark_filter

    def partitions(self) -> list[InputPartition]:
        subdirs = [
            f"{self._folder}/{entry.base_name}"
            for entry in _entries(self._folder)
            if not entry.is_file
        ]
        cohort_dirs = [
            path
            for path in [self._folder, *subdirs]
            if self._wants("dataset_id", posixpath.basename(path))
        ]
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            streams = sorted(
                chain.from_iterable(pool.map(self._streams, cohort_dirs)),
                key=lambda stream: -stream.length,
            )
        partitions_for_size = math.ceil(
            sum(stream.length + OPEN_COST_BYTES for stream in streams) / TASK_BYTES
        )
        num_partitions = max(
            1, min(len(streams), max(self._tasks, partitions_for_size))
        )
        return [
            InputPartition(streams[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return archives.coalesce_batches(
            chain.from_iterable(map(archives.lines, partition.value))
        )

    def _wants(self, column: str, value: str) -> bool:
        return all(
            _COMPARISONS[type(predicate)](value, predicate.value) == expected
            for predicate, expected in self._conditions[column]
        )

    def _streams(self, cohort_dir: str) -> list[FileSlice]:
        streams = []
        for entry in _entries(cohort_dir):
            file = FileSlice(
                posixpath.basename(cohort_dir),
                entry.base_name,
                f"{cohort_dir}/{entry.base_name}",
                0,
                entry.size,
            )
            if entry.is_file and entry.extension in ("gz", "tar"):
                streams += (
                    archives.members(file) if entry.extension == "tar" else [file]
                )
        return [
            stream for stream in streams if self._wants("file_name", stream.file_name)
        ]


def _entries(folder: str) -> list[FileInfo]:
    """List a directory, skipping entries that Spark treats as hidden."""
    file_system, location = resolve_arrow_filesystem(folder)
    entries = file_system.get_file_info(FileSelector(location))
    return [entry for entry in entries if not entry.base_name.startswith(("_", "."))]
