"""A corpus as blocks of word tokens, each with a dictionary of its own."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from targetrank.filesystem import resolve_arrow_filesystem, qualify_path
from targetrank.llm.batches import as_objects, iter_text_chunks
from targetrank.llm.corpus import stage_to_storage, prepare_binary_texts
from targetrank.runtime import new_scratch_path

BLOCK_BYTES = 8 << 20
WAVES = 4
MIN_WAVE_TOKENS_PER_CORE = 500_000
# Tables are sized from the keys in one of so many parts of the hash range.
SIZING_PARTS = 1024
END_TOKEN = b"\n"
# The context of a document's first token. As the largest key, it keeps a sorted list sorted.
START_KEY = 2**63 - 1
_ARRAY_DTYPES = {
    "doc_ids": np.int64,
    "lengths": np.int64,
    "words": np.int64,
    "tokens": np.int32,
}


class NGrams(NamedTuple):
    """A block's distinct n-grams as sorted hash ``keys``, and for each token the ``index`` of its own."""

    keys: np.ndarray
    index: np.ndarray


class Block:
    """Whole documents: their lower-cased words, split at ASCII white space, then one end token each."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.doc_ids, self.lengths, *words = (
            np.frombuffer(row[name], kind) for name, kind in _ARRAY_DTYPES.items()
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._grams = {1: NGrams(*words)}

    def grams(self, order: int) -> NGrams:
        """The n-grams that end at each token; they do not reach back beyond their document's start."""
        if order not in self._grams:
            self._grams[order] = NGrams(
                *np.unique(self.keys(order), return_inverse=True)
            )
        return self._grams[order]

    def keys(self, order: int) -> np.ndarray:
        """The key of that n-gram for each token."""
        words = self.grams(1)
        if order == 1:
            return words.keys[words.index]
        contexts = self.contexts(order)
        return (
            _mix64(contexts.keys)[contexts.index] + words.keys[words.index]
        ) & START_KEY

    def contexts(self, order: int) -> NGrams:
        """Those n-grams without their last token."""
        shorter = self.grams(order - 1)
        index = np.roll(shorter.index, 1)
        index[self.starts] = len(shorter.keys)
        return NGrams(np.append(shorter.keys, START_KEY), index)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value per token over each document."""
        return np.add.reduceat(values, self.starts)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The blocks of a task, decoded one at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield Block(batch.slice(row, 1).to_pylist()[0])


def read_block(path: str) -> Block:
    """Inside a task, the block in the file that the ``path`` column of a corpus names."""
    file_system, location = resolve_arrow_filesystem(path)
    return Block(
        pq.read_table(
            location, filesystem=file_system, partitioning=None, use_threads=False
        ).to_pylist()[0]
    )


class BlockedCorpus:
    """The documents ``(doc_id, text)``, tokenized once and stored in the scratch space."""

    def __init__(self, documents: DataFrame):
        block_bytes = BLOCK_BYTES

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get().partitionId()
            for number, chunk in enumerate(iter_text_chunks(batches, block_bytes)):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "block": task << 32 | number,
                            **_encode_block(chunk),
                            "wave": (task + number) % WAVES,
                        }
                    ]
                )

        arrays = "".join(f"{name} binary, " for name in _ARRAY_DTYPES)
        encoded = prepare_binary_texts(documents).mapInArrow(
            encode, f"block bigint, n_tokens bigint, {arrays}wave bigint"
        )
        plain = {"parquet.writer.version": "v1", "parquet.enable.dictionary": "false"}
        folder = qualify_path(
            documents.sparkSession, new_scratch_path(documents.sparkSession, "blocks")
        )
        path = F.concat(
            F.lit(f"{folder}/wave="), "wave", F.lit("/"), "_metadata.file_name"
        )
        self.blocks = stage_to_storage(
            encoded, folder, ["wave"], maxRecordsPerFile=1, **plain
        ).withColumn("path", path)
        self.n_blocks, self.n_tokens = self.blocks.selectExpr(
            "count(*)", "coalesce(sum(n_tokens), 0)"
        ).first()

    def estimate_grams(self, order: int) -> tuple[int, int]:
        """About how many distinct n-grams the corpus has, and how many its blocks have between them."""
        parts = SIZING_PARTS

        def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                keys = block.keys(order)
                yield pa.record_batch(
                    {"key": np.unique(keys[keys <= START_KEY // parts])}
                )

        found = self.blocks.mapInArrow(lowest, "key bigint")
        distinct, in_blocks = found.selectExpr(
            "approx_count_distinct(key)", "count(*)"
        ).first()
        return distinct * parts, in_blocks * parts

    def waves(self) -> list[DataFrame]:
        """The blocks in parts to be looked up one after another, which divides the peak shuffle space."""
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        if self.n_tokens < WAVES * cores * MIN_WAVE_TOKENS_PER_CORE:
            return [self.blocks]
        return [self.blocks.filter(F.col("wave") == wave) for wave in range(WAVES)]


def _encode_block(chunk: pa.RecordBatch) -> dict:
    tokens, ends = [], []
    for text in as_objects(chunk["text"]):
        tokens += text.lower().split()
        tokens.append(END_TOKEN)
        ends.append(len(tokens))
    coded = pa.array(tokens, pa.large_binary()).dictionary_encode()
    hashes = (
        np.fromiter(map(xxh3_64_intdigest, as_objects(coded.dictionary)), np.uint64)
        >> 1
    )
    words, index = np.unique(hashes, return_inverse=True)
    arrays = [chunk["doc_id"], np.diff(ends, prepend=0), words, index[coded.indices]]
    packed = {
        name: np.asarray(array, kind).tobytes()
        for (name, kind), array in zip(_ARRAY_DTYPES.items(), arrays)
    }
    return {"n_tokens": len(tokens), **packed}


def _mix64(keys: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser, which makes the key of an n-gram depend on the order of its words."""
    mixed = keys.view(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)
