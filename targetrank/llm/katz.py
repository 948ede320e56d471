"""A Katz backoff language model (Katz, 1987) over all n-grams of a corpus.

    P(w | h) = discount(c) * c / total(h)        if the n-gram h w was seen c > 0 times
             = backoff(h) * P(w | shorter h)     otherwise

The model uses Good-Turing discounting, and ``backoff`` normalizes each distribution to sum to one. The
discounted unigram mass is assigned to the unknown word. Counts and weights are stored unpruned in sharded
tables keyed by 63-bit n-gram hashes. Each task holds one shard or a bounded number of the most frequent
entries. Only keys and numeric values are shuffled, never the tokens themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.filesystem import qualify_path
from targetrank.llm.batches import unpack_binary
from targetrank.llm.corpus import stage_to_storage
from targetrank.llm.shards import (
    REQUEST_SCHEMA,
    Entries,
    ShardedTable,
    lookup_shard_values,
    shards_for,
    write_sums,
)
from targetrank.llm.token_blocks import (
    Block,
    BlockedCorpus,
    NGrams,
    iter_blocks,
    read_block,
)
from targetrank.operators.joins import union_by_name
from targetrank.runtime import new_scratch_path, scratch_scope

BLOCKS_PER_TASK = 8
SUMMARY_SCHEMA = "shards array<bigint>, n_tokens bigint, n_words bigint, freed double, discounts array<array<double>>"
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class KatzModel(NamedTuple):
    """Table location and summary statistics for a fitted model.

    ``discounts[k - 1][c]`` is the fraction of its count retained by a k-gram seen c times; the last
    entry applies to all larger counts. ``freed`` is the total count discounted from the unigrams, and
    ``shards[k - 1]`` is the number of shards holding the distinct k-grams.
    """

    folder: str
    shards: list[int]
    n_tokens: int
    n_words: int
    freed: float
    discounts: list[list[float]]

    def table(self, name: str) -> ShardedTable:
        """Return a table by name: ``counts_k`` for k-grams or ``contexts_k`` for their (k - 1)-token prefixes."""
        kind, order = name.split("_")
        if kind == "counts":
            return ShardedTable(
                self.folder, name, ("count",), self.shards[int(order) - 1]
            )
        return ShardedTable(
            self.folder, name, ("total", "backoff"), self.shards[int(order) - 2]
        )


def fit_katz(
    documents: DataFrame, folder: str, order: int = 2, max_discounted: int = 5
) -> KatzModel:
    """Fit a model on ``(doc_id, text)`` and save it to a new ``folder``.

    Counts up to ``max_discounted`` are discounted. Contexts with no discounted mass get a pseudocount of
    one to avoid zero probabilities. A null or empty text is a single end token, and with an empty corpus
    every token is the unknown word. Rows with a null id are dropped, and repeated ids are deduplicated.
    """
    if order < 1 or max_discounted < 1:
        raise InvalidInput("order and max_discounted must be positive")
    spark = documents.sparkSession
    with scratch_scope(spark):
        corpus = BlockedCorpus(documents)
        n_distinct, n_block_entries = zip(
            *map(corpus.estimate_grams, range(1, order + 1))
        )
        model = KatzModel(
            qualify_path(spark, folder),
            list(map(shards_for, n_distinct)),
            corpus.n_tokens,
            0,
            0.0,
            [],
        )
        for size in range(1, order + 1):
            counts = _count_ngrams(
                corpus, model.table(f"counts_{size}"), n_block_entries[size - 1]
            )
            histogram = counts.groupBy(
                F.least("count", F.lit(max_discounted + 2))
            ).count()
            frequencies = {
                int(count): n_ngrams for count, n_ngrams in histogram.collect()
            }
            discounts = good_turing_discounts(frequencies, max_discounted)
            model = model._replace(discounts=[*model.discounts, discounts])
            if size == 1:
                discounted_mass = sum(
                    (1 - discount) * count * frequencies.get(count, 0)
                    for count, discount in enumerate(discounts)
                )
                model = model._replace(
                    n_words=sum(frequencies.values()), freed=discounted_mass
                )
            else:
                _write_backoff_weights(corpus, model, size, n_block_entries[size - 2])
    spark.createDataFrame([model[1:]], SUMMARY_SCHEMA).coalesce(1).write.parquet(
        f"{model.folder}/summary"
    )
    return model


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that :func:`fit_katz` saved to ``folder``."""
    return KatzModel(
        qualify_path(spark, folder), *spark.read.parquet(f"{folder}/summary").first()
    )


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the log10 probability of each document ``(doc_id, text)``, including its end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (a unigram
    baseline with add-one smoothing) and ``score``. A null or empty text is a single end token. Rows with
    a null id are dropped, and repeated ids are deduplicated.
    """
    order = len(model.discounts)

    def score_block(view: _BlockModelView) -> pa.RecordBatch:
        block, counts = view.block, view.counts(1)
        baseline_log_probs = np.log10(
            (counts + 1) / (model.n_tokens + model.n_words + 1)
        )
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": block.per_document((counts > 0).astype(np.int64)),
                "base_score": block.per_document(baseline_log_probs),
                "score": block.per_document(np.log10(view.probabilities(order))),
            }
        )

    spark = documents.sparkSession
    output_path = new_scratch_path(spark, "scores")
    with scratch_scope(spark):
        corpus = BlockedCorpus(documents)
        return stage_to_storage(
            _map_blocks_with_tables(
                corpus,
                model,
                _table_names(order),
                lambda views: map(score_block, views),
                SCORES_SCHEMA,
            ),
            output_path,
        )


def good_turing_discounts(
    frequencies: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Return the Katz discount for each count, starting at 0, given the number of n-grams with each count.

    Falls back to an absolute discount of 0.5 when the estimate is undefined or outside (0, 1), as can
    happen with a small or highly duplicated corpus.
    """
    mass = [count * frequencies.get(count, 0) for count in range(max_discounted + 2)]

    def compute_discount(count: int) -> float:
        if mass[count] and mass[1] > mass[-1]:
            cutoff_ratio = mass[-1] / mass[1]
            estimate = (mass[count + 1] / mass[count] - cutoff_ratio) / (
                1 - cutoff_ratio
            )
            if 0 < estimate < 1:
                return estimate
        return 1 - 0.5 / count

    return [1.0, *map(compute_discount, range(1, max_discounted + 1)), 1.0]


class _BlockModelView(NamedTuple):
    """A block together with the model's entries for its n-grams. All results are per token."""

    model: KatzModel
    block: Block
    entries: dict[str, np.ndarray]

    def counts(self, order: int) -> np.ndarray:
        return self.entries[f"counts_{order}"][self.block.grams(order).index]

    def kept_share(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(
            self.model.discounts[order - 1], counts.astype(np.int64), mode="clip"
        )

    def probabilities(self, order: int) -> np.ndarray:
        counts = self.counts(order)
        if order == 1:
            total = self.model.n_tokens + (not self.model.freed)
            unseen_probs = np.full(len(counts), (self.model.freed or 1) / total)
        else:
            total, backoff = self.entries[f"contexts_{order}"].reshape(-1, 2).T
            index = self.block.contexts(order).index
            total, unseen_probs = total[index], np.where(total > 0, backoff, 1)[
                index
            ] * self.probabilities(order - 1)
        return np.divide(
            self.kept_share(order, counts) * counts,
            total,
            out=unseen_probs,
            where=counts > 0,
        )


def _count_ngrams(
    corpus: BlockedCorpus, table: ShardedTable, n_block_entries: int
) -> DataFrame:
    def count_block(block: Block) -> Entries:
        keys, index = _get_ngrams_for_table(block, table.name)
        return Entries(keys, np.bincount(index).astype(np.float64)[:, None])

    partial_sums = corpus.blocks.mapInArrow(
        lambda batches: table.partial_sums(map(count_block, iter_blocks(batches))),
        REQUEST_SCHEMA,
    )
    return write_sums(partial_sums, table, n_block_entries)


def _write_backoff_weights(
    corpus: BlockedCorpus, model: KatzModel, order: int, n_block_entries: int
) -> None:
    """Write each context's total count and backoff weight.

    The weight is the context's discounted mass divided by the lower-order probability of the words never
    seen after it. Sums over a context's distinct n-grams are computed over their occurrences, each weighted
    by 1 / count, so the continuations of a frequent word never have to be collected in one task.
    """
    table = model.table(f"contexts_{order}")

    def sum_context_masses(view: _BlockModelView) -> Entries:
        counts, (keys, index) = view.counts(order), view.block.contexts(order)
        terms = [
            None,
            1 - view.kept_share(order, counts),
            view.probabilities(order - 1) / counts,
        ]
        sums = np.column_stack([np.bincount(index, term, len(keys)) for term in terms])
        is_observed = sums[:, 0] > 0
        return Entries(keys[is_observed], sums[is_observed])

    def compute_total_and_backoff(
        counts: np.ndarray, discounted_mass: np.ndarray, lower_order_mass: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        total = counts + (discounted_mass <= 0)
        return total, np.where(
            discounted_mass > 0, discounted_mass, 1
        ) / total / np.maximum(1 - lower_order_mass, 1e-15)

    required_tables = [*_table_names(order - 1), f"counts_{order}"]
    partial_sums = _map_blocks_with_tables(
        corpus,
        model,
        required_tables,
        lambda views: table.partial_sums(map(sum_context_masses, views)),
        REQUEST_SCHEMA,
    )
    write_sums(partial_sums, table, n_block_entries, compute_total_and_backoff)


def _map_blocks_with_tables(
    corpus: BlockedCorpus,
    model: KatzModel,
    table_names: list[str],
    partition_fn: Callable[[Iterator[_BlockModelView]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Look up each block's entries in the named tables and apply ``partition_fn`` to each partition's blocks.

    Lookup responses are co-partitioned with the block's file path, and the receiving task reads the file.
    """
    spark = corpus.blocks.sparkSession
    tables = {name: model.table(name) for name in table_names}
    broadcasts = {
        name: spark.sparkContext.broadcast(tuple(tables[name].frequent(spark)))
        for name in table_names
    }

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for name, table in tables.items():
                keys = _get_ngrams_for_table(block, name).keys
                yield table.parcels(
                    block.number, keys[Entries(*broadcasts[name].value).find(keys) == 0]
                )

    def build_view(block_rows: pa.Table) -> _BlockModelView:
        block = read_block(block_rows["path"].drop_null()[0].as_py())
        return _BlockModelView(
            model,
            block,
            {
                name: _entries(block, name, broadcasts[name], block_rows)
                for name in table_names
            },
        )

    block_groups, results = corpus.waves(), []
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        corpus.n_blocks // len(block_groups) // BLOCKS_PER_TASK,
    )
    for blocks in block_groups:
        responses = lookup_shard_values(
            blocks.mapInArrow(build_requests, REQUEST_SCHEMA),
            tables,
            corpus.n_tokens // len(block_groups),
        )
        responses_and_paths = responses.unionByName(
            blocks.selectExpr("block AS sender", "path"), allowMissingColumns=True
        )
        sorted_rows = responses_and_paths.repartition(
            n_tasks, "sender"
        ).sortWithinPartitions("sender", "shard")
        results.append(
            stage_to_storage(
                sorted_rows.mapInArrow(
                    lambda batches: partition_fn(
                        map(build_view, _group_by_sender(batches))
                    ),
                    schema,
                )
            )
        )
    for broadcast in broadcasts.values():
        broadcast.destroy()
    return union_by_name(results)


def _entries(
    block: Block, table_name: str, broadcast: Broadcast, responses: pa.Table
) -> np.ndarray:
    """Return a table's values for a block's keys, merging broadcast frequent entries with shard lookup responses."""
    frequent_entries = Entries(*broadcast.value)
    indices = frequent_entries.find(_get_ngrams_for_table(block, table_name).keys)
    shard_values, _ = unpack_binary(
        responses.filter(pc.equal(responses["table"], table_name))["values"], np.float64
    )
    values = frequent_entries.values[indices]
    values[indices == 0] = shard_values.reshape(-1, values.shape[1])
    return values.ravel()


def _group_by_sender(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per ``sender``. The input must be sorted by ``sender``."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch["sender"], prepend=-1)), len(batch)]
        )
    )
    for _, parts in groupby(runs, lambda run: run["sender"][0].as_py()):
        yield pa.Table.from_batches(list(parts))


def _table_names(order: int) -> list[str]:
    return [
        "counts_1",
        *(
            f"{kind}_{size}"
            for size in range(2, order + 1)
            for kind in ("counts", "contexts")
        ),
    ]


def _get_ngrams_for_table(block: Block, table_name: str) -> NGrams:
    kind, order = table_name.split("_")
    return block.grams(int(order)) if kind == "counts" else block.contexts(int(order))
