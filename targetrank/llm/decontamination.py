"""Benchmark contamination detection in pure Spark SQL.

Each document is split into sliding windows sized to the benchmark items, and each window is fingerprinted with
SimHash. Multi-index hashing generates candidates by finding all item windows within a Hamming radius. Candidates
are then verified using the exact weighted Jaccard similarity between the full item and the words around the
window. Shingles are weighted by character length, so short function words count for less than content words.

Fingerprinting every item length at every position would take dozens of fingerprints per word. Instead, items
share a few ``WINDOW_SIZES``, and document windows use a stride of one fifth of their size. Each item uses the
largest size for which its shortest possible matching passage still contains a full window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.llm.corpus import (
    array_literal,
    let,
    extract_normalized_words,
    stage_to_storage,
    prepare_texts,
)
from targetrank.llm.hamming import (
    BLOCK_BITS,
    MAX_WINDOW,
    with_fingerprint,
    join_within_radius,
)

WINDOW_SIZES = (1, 2, 3, 4, 5, 7, 11, 15, 23, MAX_WINDOW)
STEPS_PER_WINDOW = 5
# Split texts into segments of this many start positions so that no row holds every word of a long text.
WORDS_PER_SEGMENT = 1024
MAX_BROADCAST_STRETCHES = 500_000
# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``contaminated``, the best ``similarity`` (0 if unmatched) and ``n_items`` matched per ``doc_id``.

    Accepts the same arguments as :func:`find_benchmark_matches`.
    """
    match_stats = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(F.max("similarity").alias("similarity"), F.count("*").alias("n_items"))
    )
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids.join(match_stats, "doc_id", "left")
        .fillna(0)
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "similarity", "n_items")
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 7,
) -> DataFrame:
    """Find the best item-length passage for each matching document ``(doc_id, text)`` and item ``(item_id, text)``.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. An item
    with fewer than ``shingle_words`` words is one shingle, and a document shorter than an item is one passage.
    Returns ``doc_id``, ``item_id``, ``start`` (word offset; earliest on ties) and ``similarity``. Verbatim
    copies are always found. With the default ``radius``, recall exceeds 99% at a similarity of 0.8.

    Texts that are null or have no words never match. Rows with a null id are dropped. Documents are
    deduplicated by ``doc_id``, but an ``item_id`` may have multiple texts. Other columns are ignored.
    """
    if not (0 < min_similarity <= 1 and 0 <= radius < BLOCK_BITS and shingle_words > 0):
        raise InvalidInput(
            f"need 0 < min_similarity <= 1, 0 <= radius < {BLOCK_BITS} and shingle_words > 0"
        )
    rows = prepare_texts(documents)
    items = stage_to_storage(_entries(benchmark, shingle_words, min_similarity))
    candidates = stage_to_storage(
        find_candidate_passages(rows, items, min_similarity, radius)
    )
    return (
        _with_candidate_words(candidates, rows)
        .join(
            items.selectExpr("entry", "item_id", "width", "shingles AS wanted"), "entry"
        )
        .groupBy("doc_id", "item_id")
        .agg(F.min(_find_best_start(min_similarity)).alias("best"))
        .selectExpr("doc_id", "item_id", "best.start", "-best.rank AS similarity")
        .filter(F.col("similarity") >= min_similarity)
    )


def find_candidate_passages(
    rows: DataFrame, items: DataFrame, min_similarity: float, radius: int
) -> DataFrame:
    """Generate unverified candidate passages from the fingerprint index.

    Returns ``doc_id``, the item's ``entry`` and ``size``, and the ``first`` and ``last`` start offsets to check.
    Each window match gives an estimated start for the item, which is padded to allow for inserted words.
    """
    item_windows = stage_to_storage(
        _fingerprint_windows(
            items.selectExpr("entry", "size", "words", "array(window) AS windows"),
            F.lit(1),
        )
    )
    window_sizes = [row.window for row in items.select("window").distinct().collect()]
    tokenized = rows.select(
        "doc_id",
        _words("text").alias("words"),
        array_literal(window_sizes, "int").alias("windows"),
    )
    matches = stage_to_storage(
        join_within_radius(
            _fingerprint_windows(tokenized, F.expr(_window_stride("window"))),
            item_windows,
            radius,
        )
    )
    padding = f"int(ceil({1 - min_similarity}D * size))"
    return (
        matches.join(
            item_windows.withColumnsRenamed(
                {"start": "offset", "fingerprint": "other"}
            ),
            ["window", "other"],
        )
        .withColumn("start", F.expr("greatest(0, start - offset)"))
        .groupBy("doc_id", "entry", "size", F.expr("start div size AS passage"))
        .agg(
            F.expr(f"greatest(0, min(start) - {padding}) AS first"),
            F.expr(f"max(start) + {padding} AS last"),
        )
        .drop("passage")
    )


def _entries(
    benchmark: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Tokenize and deduplicate items, adding an ``entry`` id, ``words``, ``size``, ``window`` and ``shingles``."""
    min_match_length = f"ceil({min_similarity} * (size - width + 1)) + width - 1"
    window_exprs = [
        f"if({window} + {_window_stride(window)} - 1 <= {min_match_length}, {window}, 1)"
        for window in WINDOW_SIZES
    ]
    return (
        benchmark.filter(F.col("item_id").isNotNull())
        .select("item_id", _words(F.col("text").cast("string")).alias("words"))
        .distinct()
        .selectExpr(
            "*", "size(words) AS size", f"least(size, {shingle_words}) AS width"
        )
        .filter("size > 0")
        .selectExpr(
            "*",
            f"greatest({', '.join(window_exprs)}) AS window",
            "monotonically_increasing_id() AS entry",
        )
        .withColumn("shingles", F.array_distinct(_build_shingles(F.col("words"))))
    )


def _fingerprint_windows(rows: DataFrame, stride: Column) -> DataFrame:
    """Explode ``words`` and the sizes in ``windows`` into rows of ``window``, ``start`` and ``fingerprint``."""

    def split_into_segments(hashes: Column) -> Column:
        def build_segment(origin: Column) -> Column:
            return F.struct(
                origin, F.slice(hashes, origin + 1, WORDS_PER_SEGMENT + MAX_WINDOW)
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(hashes), F.lit(WORDS_PER_SEGMENT)),
            build_segment,
        )

    passthrough_cols = rows.drop("words", "windows").columns
    starts = F.sequence(
        F.lit(0),
        F.expr(f"least(size(hashes) - window, {WORDS_PER_SEGMENT - 1})"),
        stride,
    )
    return (
        rows.select(
            *passthrough_cols,
            "windows",
            F.inline(let(F.transform("words", _hash_word), split_into_segments)).alias(
                "origin", "hashes"
            ),
        )
        .select(
            *passthrough_cols, "origin", "hashes", F.explode("windows").alias("window")
        )
        .filter("window <= size(hashes)")
        .withColumn("start", F.explode(starts))
        .transform(with_fingerprint)
        .selectExpr(
            *passthrough_cols, "window", "origin + start AS start", "fingerprint"
        )
    )


def _with_candidate_words(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the ``words`` each candidate covers. Each text is tokenized once, regardless of its candidate count."""
    candidates = candidates.withColumn(
        "origin", F.expr(f"first - first % {WORDS_PER_SEGMENT}")
    )
    segments = candidates.groupBy("doc_id", "origin").agg(
        F.expr("max(last + size - origin) AS length")
    )
    doc_segments = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("origin", "length")).alias("stretches")
    )

    def slice_segments(words: Column) -> Column:
        return F.transform(
            "stretches",
            lambda seg: F.struct(
                seg.origin, F.slice(words, seg.origin + 1, seg["length"])
            ),
        )

    if segments.count() <= MAX_BROADCAST_STRETCHES:
        doc_segments = F.broadcast(doc_segments)
    segment_words = rows.join(doc_segments, "doc_id").select(
        "doc_id", F.inline(let(_words("text"), slice_segments)).alias("origin", "words")
    )
    words = F.expr("slice(words, first - origin + 1, last - first + size)")
    return candidates.join(
        stage_to_storage(segment_words), ["doc_id", "origin"]
    ).withColumn("words", words)


def _find_best_start(min_similarity: float) -> Column:
    """Return the ``start`` that best matches the ``wanted`` shingles, and its ``rank`` (negated similarity)."""

    def find_best_match(shingles: Column) -> Column:
        span = F.expr("size - width + 1")

        def score_offset(offset: Column) -> Column:
            passage = F.slice(shingles, offset + 1, span)
            intersection, union = (
                _total_shingle_length(set_op(passage, "wanted"))
                for set_op in (F.array_intersect, F.array_union)
            )
            return F.struct(
                (-intersection / union).alias("rank"),
                (F.col("first") + offset).alias("start"),
            )

        could_match = (
            _total_shingle_length(F.array_intersect(shingles, "wanted"))
            / _total_shingle_length(F.col("wanted"))
            >= min_similarity
        )
        offsets = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(shingles) - span))
        return F.when(could_match, F.array_min(F.transform(offsets, score_offset)))

    return let(_build_shingles(F.col("words")), find_best_match)


def _window_stride(window: int | str) -> str:
    return f"greatest(1, int({window} / {STEPS_PER_WINDOW}))"


def _words(text: Column | str) -> Column:
    return extract_normalized_words(
        F.regexp_replace(text, rf"[\P{{ASCII}}&&[{UNSPACED_SCRIPT_RANGES}]]", " $0 ")
    )


def _hash_word(word: Column) -> Column:
    return F.xxhash64(word)


def _build_shingles(words: Column) -> Column:
    """Build shingles of ``width`` consecutive words, in order. Shorter inputs produce a single shingle."""

    def to_shingles(word_array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.lit(1), F.size(word_array) - F.col("width") + 1)
        )
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(word_array, start, F.col("width")), " "),
        )

    return let(words, to_shingles)


def _total_shingle_length(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))
