"""SimHash fingerprinting of word windows and Hamming distance search, both using Spark code generation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns

BITS = 64
BLOCK_BITS = 16
BLOCKS = BITS // BLOCK_BITS
# One less than a power of two, so the most significant bit of a vote count gives the majority.
MAX_WINDOW = 31
# About 150 MB as a hash table.
MAX_BROADCAST_KEYS = 3_000_000


def with_fingerprint(windows: DataFrame) -> DataFrame:
    """Replace ``hashes`` with the SimHash ``fingerprint`` of the ``window`` hashes beginning at ``start``.

    Each bit is set by majority vote. The 64 counters are bit-sliced, with one long per binary digit, and
    summed with carry-save adders. Short windows are padded with votes that cancel out.
    """
    # Keep the generated code small: it shares a method with the next join, and the JIT skips methods over 8,000 bytes.
    votes = {
        f"_vote{pos}": f"coalesce(get(_own, {pos}), {-(pos % 2)}L)"
        for pos in range(MAX_WINDOW)
    }
    formulas = {"_own": "slice(hashes, start + 1, window)"} | votes
    operands = list(votes)
    while len(operands) > 1:
        carries = []
        while len(operands) > 1:
            a, b, c, *operands = operands
            operands.append(f"_sum{len(formulas)}")
            carries.append(f"_carry{len(formulas)}")
            formulas |= {
                operands[-1]: f"{a} ^ {b} ^ {c}",
                carries[-1]: f"({a} & {b}) | ({c} & ({a} | {b}))",
            }
        operands = carries
    passthrough_cols = windows.drop("hashes").columns
    return windows.select(*passthrough_cols, *to_aliased_columns(formulas)).select(
        *passthrough_cols, F.col(operands[0]).alias("fingerprint")
    )


def join_within_radius(
    windows: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join each distinct ``(window, fingerprint)`` row to indexed fingerprints (``other``) within ``radius`` bits.

    Only windows of the same size match. Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). The
    per-block radii, each plus one, sum to more than ``radius``, so any two fingerprints within ``radius`` are
    also within the per-block radius in at least one block.

    If the result is small enough to broadcast, the index is expanded to all keys within the per-block radii.
    Otherwise it holds only exact block keys and the probe side is expanded. If even that index is too large
    to broadcast, the index is expanded and both sides are shuffled for a sort-merge join.
    """
    block_radii = [(radius - block) // BLOCKS for block in range(BLOCKS)]
    exact_probes = [block << BLOCK_BITS for block in range(BLOCKS)]
    expanded_probes = [
        block_prefix + sum(1 << pos for pos in positions)
        for block_prefix, block_radius in zip(exact_probes, block_radii)
        for n_flips in range(block_radius + 1)
        for positions in combinations(range(BLOCK_BITS), n_flips)
    ]

    def with_join_keys(df: DataFrame, probes: list[int]) -> DataFrame:
        block_expr = f"shiftright(fingerprint, shiftright(probe, {BLOCK_BITS}) * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
        exploded = df.withColumn(
            "probe", F.expr(f"explode(array({', '.join(map(str, probes))}))")
        )
        return exploded.withColumn(
            "key", F.expr(f"window * {BLOCKS << BLOCK_BITS} + (probe ^ ({block_expr}))")
        )

    indexed = indexed.select("window", "fingerprint").distinct()
    max_keys_per_row = MAX_BROADCAST_KEYS / max(1, indexed.count())
    index_probes, query_probes = (
        (exact_probes, expanded_probes)
        if len(exact_probes) <= max_keys_per_row < len(expanded_probes)
        else (expanded_probes, exact_probes)
    )
    index = with_join_keys(indexed, index_probes).selectExpr(
        "key", "fingerprint AS other"
    )
    return (
        with_join_keys(windows, query_probes)
        .join(
            index.hint(
                "broadcast" if len(index_probes) <= max_keys_per_row else "merge"
            ),
            "key",
        )
        .filter(f"bit_count(fingerprint ^ other) <= {radius}")
        .select(*windows.columns, "other")
        .distinct()
    )
