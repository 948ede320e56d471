"""Tests for benchmark matching, checked against a brute-force comparison of every window with every item."""

import random
import re
from functools import cache

import pytest

from targetrank.llm import decontamination, hamming, queries
from targetrank.llm.decontamination import find_benchmark_matches, detect_contamination
from targetrank.llm.hamming import with_fingerprint, join_within_radius
from tests.llm.support import (
    collect_by_id,
    make_documents,
    empty_documents,
    random_text,
    has_python_step,
    table,
)
from tests.support import read_table

BENCHMARK_ITEMS = {
    1: random_text(1, 14),
    2: random_text(2, 60),
    3: random_text(3, 25) + " Éé ñ",
    4: "too short",
    5: None,
    6: random_text(1, 14),
}
BENCHMARK_ITEMS |= {7: "Who wrote Moby Dick?", 8: "《白鲸记》的作者是谁？", 9: "?!"}


def make_benchmark(spark, items):
    rows = (
        [*items.items(), *list(items.items())[:1], (None, random_text(50, 30))]
        if items
        else []
    )
    return table(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "1 AS size", "2 AS doc_id"
    )


def split_words(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def brute_force_matches(texts, items):
    @cache
    def get_shingles(words, width):
        return {" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}

    best_matches = {}
    items = {
        item_id: tuple(words)
        for item_id, text in items.items()
        if (words := split_words(text))
    }
    for doc_id, words in (
        (doc_id, tuple(split_words(text))) for doc_id, text in texts.items()
    ):
        for item_id, item in items.items():
            item_shingles = get_shingles(item, width := min(5, len(item)))
            for start in range(
                max(1, len(words) - len(item) + 1)
                if item_shingles & get_shingles(words, width)
                else 0
            ):
                window_shingles = get_shingles(words[start : start + len(item)], width)
                similarity = sum(map(len, window_shingles & item_shingles)) / sum(
                    map(len, window_shingles | item_shingles)
                )
                if (
                    similarity >= 0.8
                    and similarity > best_matches.get((doc_id, item_id), (0, 0))[1]
                ):
                    best_matches[doc_id, item_id] = (start, similarity)
    return best_matches


def replace_words(text, *positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_matches_equal_brute_force(spark, settings, monkeypatch, broadcasts):
    if not broadcasts:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_STRETCHES", 0)
        monkeypatch.setattr(hamming, "MAX_BROADCAST_KEYS", 0)
    texts = {
        1: BENCHMARK_ITEMS[1],
        2: f"{random_text(10, 300)} {BENCHMARK_ITEMS[3].upper().replace(' ', ',  ')}!\n{random_text(11, 40)} {BENCHMARK_ITEMS[1]}",
        3: f"{random_text(12, 7)} {replace_words(BENCHMARK_ITEMS[2], 30)} {random_text(13, 7)}",
        4: f"{random_text(14, 7)} {replace_words(BENCHMARK_ITEMS[2], 10, 20, 30, 40)}",
        5: " ".join(BENCHMARK_ITEMS[2].split()[:55]),
        6: " ".join(BENCHMARK_ITEMS[2].split()[:20]) + " " + random_text(15, 100),
        7: f"{random_text(16, 20_000)} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}",
        8: None,
        9: "too short",
        10: random_text(50, 30),
        11: "who wrote Moby-Dick",
        12: "请问白鲸记的作者是谁呢? Who wrote it?",
    }
    matches = find_benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert {
        (row.doc_id, row.item_id): (row.start, row.similarity) for row in matches
    } == brute_force_matches(texts, BENCHMARK_ITEMS)
    assert {row.doc_id for row in matches} == {1, 2, 3, 5, 7, 9, 11, 12}


def test_finds_all_matches_when_items_share_a_template(spark):
    template = random_text(99, 25)
    items = {i: f"{template} {random_text(100 + i, 35)}" for i in range(200)}
    texts = {
        i: f"{random_text(i, i)} {replace_words(items[i], 5 * i)} {random_text(50 + i, 9)}"
        for i in range(13)
    }
    texts |= {
        20: f"{template} {random_text(20, 50)} {template}",
        21: replace_words(items[21], 4, 9, 14, 19),
        22: items[199],
    }
    matches = find_benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert {
        (row.doc_id, row.item_id): (row.start, row.similarity) for row in matches
    } == brute_force_matches(texts, items)
    assert {row.doc_id for row in matches} == {*range(13), 22}


def test_recall_is_high_near_similarity_threshold(spark):
    rng = random.Random(1)
    items = {i: random_text(i, 14 + 2 * i) for i in range(60)}
    texts = {}
    for doc_id in range(900):
        words = items[doc_id % 60].split()
        for _ in range(max(1, len(words) // 45)):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["other", words[position]]]
            )
        texts[doc_id] = (
            f"{random_text(1000 + doc_id, doc_id % 13)} {' '.join(words)} {random_text(2000 + doc_id, 5)}"
        )
    expected = brute_force_matches(texts, items)
    matches = find_benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).collect()
    assert {
        ((row.doc_id, row.item_id), (row.start, row.similarity)) for row in matches
    } <= expected.items()
    borderline_pairs = {
        pair for pair, (_, similarity) in expected.items() if similarity < 0.87
    }
    assert (
        len(borderline_pairs & {row[:2] for row in matches})
        >= 0.99 * len(borderline_pairs)
        > 300
    )


def test_finds_every_item_in_long_document(spark):
    items = {i: random_text(i, 50) for i in range(200)}
    text = " ".join(f"{random_text(1000 + i, 250)} {item}" for i, item in items.items())
    matches = find_benchmark_matches(
        make_documents(spark, {1: text}), make_benchmark(spark, items)
    ).collect()
    assert sorted(map(tuple, matches)) == [(1, i, 300 * i + 250, 1.0) for i in items]


def test_fingerprint_is_bitwise_majority_of_window_hashes(spark):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(40)]
    windows_df = table(
        spark,
        [(hashes, 3, n) for n in range(1, 32, 2)],
        "hashes array<bigint>, start int, window int",
    )
    for start, size, fingerprint in with_fingerprint(windows_df).collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            2**bit for bit, count in enumerate(bit_counts) if 2 * count > size
        )


@pytest.mark.parametrize(
    "radius, max_keys", [(2, 10_000), (7, 10_000), (7, 40), (9, 0)]
)
def test_hamming_join_returns_each_pair_within_radius_once(
    spark, monkeypatch, radius, max_keys
):
    monkeypatch.setattr(hamming, "MAX_BROADCAST_KEYS", max_keys)
    rng = random.Random(radius)
    items = [(item_id, rng.getrandbits(64)) for item_id in range(10)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 3 - 1))
        for i in range(900)
    )
    windows = [
        (start, items[start % 10][1] ^ mask) for start, mask in enumerate(flip_masks)
    ]

    def to_signed_df(rows):
        return table(
            spark,
            [(i, value - 2**63, 9) for i, value in rows],
            "start int, fingerprint bigint, window int",
        )

    matches_df = join_within_radius(
        to_signed_df(windows), to_signed_df(items), radius
    ).select("start", "other")
    expected = [
        (start, b - 2**63)
        for start, a in windows
        for _, b in items
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_query_flags_contaminated_documents_without_python_udfs(spark, tiny):
    texts = {row["doc_id"]: row["text"] for row in read_table(tiny, "documents")}
    expected = brute_force_matches(
        texts, {row["item_id"]: row["text"] for row in read_table(tiny, "benchmark")}
    )
    actual = {}
    assert not has_python_step(
        spark,
        lambda: actual.update(
            collect_by_id(queries.find_contaminated_documents(spark, tiny))
        ),
    )
    assert actual.keys() == texts.keys()
    assert (
        {i for i, row in actual.items() if row.contaminated}
        == {doc_id for doc_id, _ in expected}
        != set()
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        detect_contamination(
            empty_documents(spark), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = detect_contamination(
        make_documents(spark, {1: BENCHMARK_ITEMS[1]}), make_benchmark(spark, {})
    )
    assert list(map(tuple, result_df.collect())) == [(1, False, 0.0, 0)]
