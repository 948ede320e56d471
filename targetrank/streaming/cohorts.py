"""Incrementally update cohort results as lines of per-sample count files arrive, in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from targetrank import filesystem
from targetrank.operators import diffexp, expression, labels, moments
from targetrank.operators.joins import (
    MAX_PUSHED_KEYS,
    build_isin_filter,
    lookup,
    filter_by_keys,
    union_by_name,
)
from targetrank.operators.ordering import first_per_key
from targetrank.operators.protocols import PROTOCOLS
from targetrank.runtime import run_concurrently, materialize_as_parquet
from targetrank.schemas import FILE_KEY
from targetrank.sources import htseq, series
from targetrank.store import Store
from targetrank.streaming.feeds import start_foreach_batch

_PROTOCOL = PROTOCOLS["htseq"]
# Number of hex digits of the dataset ID hash used as the journal bucket. Existing journals depend on this value.
_BUCKET_DIGITS = 1


def follow_sample_totals(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each count file's library size and detected genes in ``sample_totals``."""
    table_name = "sample_totals"

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        accumulated_lines = _get_lines_for_files(
            _append_and_read_journal(store, table_name, batch),
            materialize_as_parquet(batch.select(FILE_KEY).distinct()),
        )
        store.upsert(
            table_name,
            expression.sample_totals(htseq.SampleFiles(accumulated_lines).counts()),
        )

    is_count_file = F.col("file_name").endswith(htseq.SUFFIX)
    return start_foreach_batch(
        lines.filter(is_count_file).drop("arrived_at"),
        store,
        table_name,
        process_batch,
        every,
    )


def follow_differential_expression(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``differential_expression`` for cohorts with per-sample count files.

    The ``gene_moments`` table holds running sums per gene. Each batch parses only the files that it appends to, labels,
    relabels or supersedes, retracting their previous contributions and adding their current ones. A single new
    sample changes every p-value in its cohort, so the affected cohorts are then retested from the sums.
    """
    table_name = "differential_expression"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_no", F.lit(batch_id).cast("long"))
        updated_files = materialize_as_parquet(
            batch.selectExpr(*FILE_KEY, "batch_no AS revision").distinct()
        )
        buckets = _get_journal_buckets(updated_files)
        journal = _append_and_read_journal(store, f"{table_name}/lines", batch, buckets)
        revisions = _append_and_read_journal(
            store,
            f"{table_name}/files",
            _expand_revisions_to_samples(updated_files, journal),
            buckets,
        )
        datasets = updated_files.select("dataset_id").distinct()
        samples = materialize_as_parquet(
            _get_signed_samples(
                filter_by_keys(revisions, datasets, "dataset_id"), batch_id
            )
        )
        updated_moments = _update_moments(store, datasets, journal, samples, batch_id)
        group_sizes = diffexp.group_sizes(samples.filter("sign = 1"), ["dataset_id"])
        store.upsert(
            table_name,
            moments.compare_groups(updated_moments, group_sizes),
            cleared=datasets,
        )

    file_name = F.col("file_name")
    is_count_or_series_file = file_name.endswith(htseq.SUFFIX) | file_name.endswith(
        series.SUFFIX
    )
    return start_foreach_batch(
        lines.filter(is_count_or_series_file).drop("arrived_at"),
        store,
        table_name,
        process_batch,
        every,
    )


def _expand_revisions_to_samples(files: DataFrame, journal: DataFrame) -> DataFrame:
    """Return one row per new file ``revision``, plus one per sample that an updated series file now labels."""
    series_files = files.filter(F.col("file_name").endswith(series.SUFFIX))
    sample_metadata = labels.label_samples(
        series.parse_samples_by_file(_get_lines_for_files(journal, series_files))
    )
    sample_labels = sample_metadata.selectExpr(
        *FILE_KEY, "place", "accession", f"{_PROTOCOL.label_rule} AS label"
    )
    return union_by_name(
        [sample_labels.filter("label IS NOT NULL").join(series_files, FILE_KEY), files]
    )


def _get_signed_samples(revisions: DataFrame, batch_id: int) -> DataFrame:
    """Return the labelled count files and their ``revision`` before (``sign`` -1) and after (``sign`` 1) the batch."""
    snapshots = revisions.selectExpr("*", "explode(array(1, -1)) AS sign").filter(
        f"revision < {batch_id} + int(sign = 1)"
    )
    sample_key = ["sign", "dataset_id", "accession"]
    latest_count_files = first_per_key(
        snapshots.filter(F.col("file_name").endswith(htseq.SUFFIX)).withColumn(
            "accession", htseq.sample_name()
        ),
        sample_key,
        [F.desc("file_name"), F.desc("revision")],
    )
    sample_labels = (
        snapshots.selectExpr(
            "*",
            "rank() OVER (PARTITION BY sign, dataset_id, file_name ORDER BY revision DESC) AS age",
        )
        .filter("age = 1 AND label IS NOT NULL")
        .groupBy(sample_key)
        .agg(F.expr("min_by(label, struct(file_name, place)) AS label"))
    )
    return (
        latest_count_files.drop("label")
        .join(sample_labels, sample_key)
        .select(*FILE_KEY, "revision", "label", "sign")
    )


def _update_moments(
    store: Store,
    datasets: DataFrame,
    journal: DataFrame,
    samples: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Apply a batch to the datasets' stored moments and return them. Storing the batch ID makes this idempotent."""
    table_name = "gene_moments"
    stored_moments = (
        [filter_by_keys(store.read(table_name), datasets, "dataset_id")]
        if store.has(table_name)
        else []
    )
    if (
        stored_moments
        and not stored_moments[0].filter(F.col("batch_no") == batch_id).isEmpty()
    ):
        return stored_moments[0]
    net_changes = samples.groupBy(*FILE_KEY, "revision", "label").agg(
        F.expr("int(sum(sign)) AS sign")
    )
    changed_lines = _get_lines_for_files(
        journal, materialize_as_parquet(net_changes.filter("sign != 0"))
    ).filter("batch_no <= revision")
    counts = materialize_as_parquet(
        htseq.SampleFiles(changed_lines).counts("sign", "label")
    )
    merged = moments.merge_moments(
        union_by_name(
            [moments.compute_gene_moments(counts, _PROTOCOL.min_level), *stored_moments]
        )
    )
    # Materialize first because an upsert reads its input twice: to choose the layout, then to write.
    updated_moments = materialize_as_parquet(
        merged.withColumn("batch_no", F.lit(batch_id).cast("long"))
    )
    store.upsert(table_name, updated_moments)
    return updated_moments


def _append_and_read_journal(
    store: Store, name: str, rows: DataFrame, buckets: tuple[str, ...] | None = None
) -> DataFrame:
    """Append rows to a journal and return the full contents of the affected buckets.

    Readers ignore duplicate rows, so appending a batch twice is safe. Datasets are hashed into a fixed
    number of buckets, so a batch's file count does not grow with its number of datasets. Passing the
    rows' ``buckets`` avoids an extra scan.
    """
    journal_path = f"{store.output}/journals/{name}"
    sorted_rows = (
        rows.withColumn("dataset", _folder())
        .hint("rebalance", "dataset")
        .sortWithinPartitions("dataset", *FILE_KEY)
    )
    affected_buckets, _ = run_concurrently(
        store.spark,
        lambda: _get_journal_buckets(rows) if buckets is None else buckets,
        lambda: sorted_rows.write.mode("append")
        .partitionBy("dataset")
        .parquet(journal_path),
    )
    # Match by prefix because older journals use the full hash in partition names.
    partitions = [
        partition
        for partition in filesystem.glob_paths(store.spark, journal_path, "dataset=*")
        if partition.startswith(affected_buckets)
    ]
    return store.spark.read.schema(rows.schema).parquet(
        *(f"{journal_path}/{partition}" for partition in partitions)
    )


def _folder() -> Column:
    """Hash the dataset ID to a bucket that is path-safe for any ID. Large datasets are still written by many tasks."""
    return (
        F.md5(F.coalesce("dataset_id", F.lit("")))
        .substr(1, _BUCKET_DIGITS)
        .alias("dataset")
    )


def _get_journal_buckets(rows: DataFrame) -> tuple[str, ...]:
    """Return the bucket directory names for the datasets in ``rows``. They are the same in every journal."""
    # Hash once per dataset. Without the count, Spark would collapse the two aggregations and hash every row.
    bucket_counts = rows.select("dataset_id").distinct().groupBy(_folder()).count()
    return tuple(f"dataset={row.dataset}" for row in bucket_counts.collect())


def _get_lines_for_files(journal: DataFrame, files: DataFrame) -> DataFrame:
    """Join ``files`` to their journal lines. The journal is sorted, so predicate pushdown skips other files' data."""
    for key in FILE_KEY:
        if (
            key_filter := build_isin_filter(
                files.select(key).distinct(), key, MAX_PUSHED_KEYS
            )
        ) is not None:
            journal = journal.filter(key_filter)
    return lookup(journal, files, FILE_KEY, "inner")
