"""Tests for the sharded Katz backoff model, checked against an in-memory recursive reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from targetrank.llm import queries, shards, token_blocks
from targetrank.llm.katz import (
    fit_katz,
    good_turing_discounts,
    load_katz,
    score_documents,
)
from tests.llm.support import collect_by_id, make_documents, empty_documents
from tests.support import read_table


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text, order):
    padded = ["start"] * (order - 1) + tokenize(text)
    return [
        (tuple(padded[i : i + order - 1]), padded[i + order - 1])
        for i in range(len(padded) - order + 1)
    ]


def fit_reference_model(texts, order):
    """Return a function computing P(word | context), and the next-word counts for each context."""
    next_word_counts = defaultdict(Counter)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        discounts[n] = good_turing_discounts(Counter(counts.values()), 5)
        for (context, word), count in counts.items():
            next_word_counts[context][word] = count

    @cache
    def distribution(context):
        observed = next_word_counts[context]
        discounted = {
            word: count * discounts[len(context) + 1][min(count, 6)]
            for word, count in observed.items()
        }
        total = observed.total() + (min(observed.values(), default=6) > 5)
        unseen_mass = (
            1 - sum(probability(context[1:], word) for word in observed)
            if context
            else 1
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / unseen_mass

    def probability(context, word):
        observed_probs, backoff_weight = distribution(context)
        return observed_probs.get(word) or backoff_weight * (
            probability(context[1:], word) if context else 1
        )

    return probability, next_word_counts


def assert_reference_scores(actual, train_texts, texts, order):
    probability, next_word_counts = fit_reference_model(train_texts, order)
    unigram_counts = next_word_counts[()]
    for context in list(next_word_counts)[:: len(next_word_counts) // 20 + 1]:
        assert sum(
            probability(context, word) for word in [*unigram_counts, "unknown"]
        ) == pytest.approx(1)
    assert actual.keys() == texts.keys()
    total = unigram_counts.total() + len(unigram_counts) + 1
    for doc_id, text in texts.items():
        row, tokens = actual[doc_id], tokenize(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in unigram_counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((unigram_counts[t] + 1) / total) for t in tokens), 1e-9
        )
        assert row.score == pytest.approx(
            sum(math.log10(probability(*g)) for g in extract_ngrams(text, order)), 1e-9
        )


def zipf_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n_words))


def test_discounts_use_good_turing_with_fallback_for_invalid_estimates():
    assert good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [1, 0.3 / 0.7, 0.2 / 0.7, 1]
    )
    assert (
        good_turing_discounts({1: 1, 2: 50, 3: 9}, 2)
        == good_turing_discounts({}, 2)
        == [1, 0.5, 0.75, 1]
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_across_multiple_blocks_and_waves(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(token_blocks, "WAVES", 2)
    monkeypatch.setattr(token_blocks, "MIN_WAVE_TOKENS_PER_CORE", 1)
    monkeypatch.setattr(token_blocks, "SIZING_PARTS", 2)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 500)
    monkeypatch.setattr(shards, "FREQUENT_KEYS", 40)
    train_texts = {i: zipf_text(i, 3 * i) for i in range(50)} | {
        50 + i: "Always THIS É" for i in range(9)
    }
    train_texts |= {-1: None, -2: " \n"}
    texts = train_texts | {
        100: zipf_text(100, 30_000),
        101: "always never é\xa0é w1",
        102: "",
    }
    model = fit_katz(make_documents(spark, train_texts), str(tmp_path / "model"), order)
    assert load_katz(spark, str(tmp_path / "model")) == model
    assert model.table("counts_1").rows(spark).count() == model.n_words
    actual = collect_by_id(score_documents(make_documents(spark, texts), model))
    assert_reference_scores(actual, train_texts.values(), texts, order)


def test_shard_count_tracks_distinct_ngrams_and_duplicates_are_summed_across_lanes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(token_blocks, "SIZING_PARTS", 1)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 150)
    monkeypatch.setattr(shards, "SHARDS_PER_TASK", 3)
    monkeypatch.setattr(shards, "FREQUENT_KEYS", 40)
    text = zipf_text(1, 600)
    duplicates = dict.fromkeys(range(20), text)
    bigram_counts = Counter(extract_ngrams(text, 2))
    model = fit_katz(make_documents(spark, duplicates), str(tmp_path / "model"))
    bigram_table = model.table("counts_2")
    assert model.shards == [1, pytest.approx(len(bigram_counts) / 150, abs=1)]
    assert bigram_table.lanes(20 * len(bigram_counts)) > shards.SHARDS_PER_TASK
    expected_counts = sorted(20 * count for count in bigram_counts.values())
    assert (
        sorted(row["count"] for row in bigram_table.rows(spark).collect())
        == expected_counts
    )
    broadcast_counts = sorted(bigram_table.frequent(spark).values[1:, 0])
    assert (
        0 < len(broadcast_counts) <= 40
        and broadcast_counts == expected_counts[-len(broadcast_counts) :]
    )
    assert_reference_scores(
        collect_by_id(score_documents(make_documents(spark, duplicates), model)),
        duplicates.values(),
        duplicates,
        2,
    )


def test_query_excludes_held_out_documents_from_training(spark, tiny):
    texts = {row["doc_id"]: row["text"] for row in read_table(tiny, "documents")}
    train_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    }
    actual = collect_by_id(queries.score_with_language_model(spark, tiny))
    assert {
        doc_id for doc_id, row in actual.items() if not row.held_out
    } == train_texts.keys()
    assert {row.train_tokens for row in actual.values()} == {
        sum(len(tokenize(t)) for t in train_texts.values())
    }
    assert_reference_scores(actual, train_texts.values(), texts, 2)


def test_empty_model_treats_all_tokens_as_unknown(spark, tmp_path):
    model = fit_katz(empty_documents(spark), str(tmp_path / "model"))
    assert score_documents(empty_documents(spark), model).collect() == []
    assert tuple(score_documents(make_documents(spark, {1: "a b"}), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
