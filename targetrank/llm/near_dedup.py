"""Near-duplicate detection using SimHash and a fuzzy join on the anchor points of a covering code.

The anchors (Afrati et al., "Fuzzy Joins Using MapReduce", 2012) are the 64-bit words whose set bit
positions XOR to zero. This is the Hamming code with one free bit, so each fingerprint is within one
bit of its assigned (``home``) anchor. A fingerprint is replicated to every anchor within that covering
radius plus the threshold and compared with the fingerprints assigned there. Each anchor is assigned at
most 64 distinct fingerprints, so there are no hot keys and the work stays linear even for skewed corpora.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from targetrank.errors import InvalidInput
from targetrank.llm.batches import as_objects, iter_text_chunks
from targetrank.llm.components import connected_components
from targetrank.llm.corpus import stage_to_storage, prepare_binary_texts
from targetrank.operators.joins import lookup
from targetrank.runtime import get_parallelism

BITS = 64
COVERING_RADIUS = 1
# A fingerprint has about 33, 680 and 10,600 candidate anchors at distances 1, 2 and 3.
MAX_DISTANCE = 3


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group ``(doc_id, text)`` into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the group.
    Texts without words have a fingerprint of zero and are matched like any other. Rows with a null id
    are dropped, and repeated ids are deduplicated.
    """
    doc_fingerprints = stage_to_storage(compute_simhashes(documents, shingle_words))
    distinct_fingerprints = stage_to_storage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    members = stage_to_storage(
        lookup(components, distinct_fingerprints, ["fingerprint"], "inner")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    members = lookup(members, component_ids, ["component"], "inner").select(
        "fingerprint", "component_id"
    )
    groups = lookup(distinct_fingerprints, members, ["fingerprint"]).selectExpr(
        "fingerprint", "coalesce(component_id, first_id) AS component_id"
    )
    return lookup(doc_fingerprints, stage_to_storage(groups), ["fingerprint"], "inner")


def compute_simhashes(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with the 64-bit SimHash ``fingerprint`` of its text.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the word shingles, including
    duplicates. Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle.
    """

    def simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(42))), np.uint8
        ).reshape(-1, 8)
        votes = (
            np.unpackbits(hashes.ravel()).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(2 * votes > len(hashes)).tobytes()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = np.frombuffer(
                b"".join(map(simhash, as_objects(chunk["text"]))), ">i8"
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": fingerprints.astype(np.int64),
                }
            )

    return prepare_binary_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_hamming_pairs(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each pair ``(a, b)`` of distinct ``fingerprint`` values within ``max_distance`` bits exactly once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InvalidInput(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    spark = distinct_fingerprints.sparkSession
    with_anchors = distinct_fingerprints.select(
        "fingerprint", _syndrome(F.col("fingerprint")).alias("syndrome")
    ).withColumn(
        "home",
        F.expr("if(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    flip_masks = spark.createDataFrame(
        _flips_by_syndrome(COVERING_RADIUS + max_distance)
    )
    replicas = (
        with_anchors.repartition(get_parallelism(spark), "fingerprint")
        .join(F.broadcast(flip_masks), "syndrome")
        .withColumn("flip", F.explode("flips"))
        .withColumn("anchor", F.expr("fingerprint ^ flip"))
        # A pair matches at both of its home anchors, so keep only the lower one.
        .filter("anchor <= home")
        .select("anchor", "flip")
    )
    anchor_members = with_anchors.selectExpr("home AS anchor", "fingerprint AS a").hint(
        "shuffle_hash"
    )
    return (
        replicas.join(anchor_members, "anchor")
        .withColumn("b", F.expr("anchor ^ flip"))
        .filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
        # Pairs sharing a home anchor appear in both orders, so keep one. A free-bit flip implies different homes.
        .filter("a < b OR bit_count(flip) > 1 OR flip = 1")
        .select("a", "b")
    )


def _syndrome(fingerprint: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the set bit positions."""
    syndrome_bits = range((BITS - 1).bit_length())
    masks = [
        _bits_to_int64(pos for pos in range(BITS) if pos >> bit & 1)
        for bit in syndrome_bits
    ]
    return sum(
        F.bit_count(fingerprint.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in zip(syndrome_bits, masks)
    )


def _flips_by_syndrome(max_flips: int) -> pa.Table:
    """For each syndrome, list the XOR masks of at most ``max_flips`` bits that map a fingerprint to an anchor."""
    flip_masks: list[list[int]] = [[] for _ in range(BITS)]
    for n_flips in range(max_flips + 1):
        for positions in combinations(range(BITS), n_flips):
            flip_masks[reduce(xor, positions, 0)].append(_bits_to_int64(positions))
    return pa.table(
        {"syndrome": pa.array(range(BITS), pa.int32()), "flips": flip_masks}
    )


def _bits_to_int64(positions) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << pos) if pos == BITS - 1 else 1 << pos for pos in positions)
