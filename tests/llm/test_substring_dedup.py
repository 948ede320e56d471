"""Test difference-cover substring deduplication against a brute-force scan of every window."""

import pytest

from targetrank.llm import queries, queries_sql
from targetrank.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    collect_by_id,
    make_documents,
    empty_documents,
    random_text,
)
from tests.support import assert_same_rows, query_duckdb


def brute_force_dedup(texts, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result[doc_id] = (len(words), len(removed), removed, deduplicated.decode())
    return result


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 6, 20, 50])
def test_removes_repeated_passages_at_every_offset(spark, window):
    passage = random_text(0, window)
    short_passage = random_text(1, window - 1)
    texts = {
        i: f"{random_text(100 + i, i)}\n{passage}\t {random_text(200 + i, i % 3)}"
        for i in range(35)
    }
    texts |= {
        100 + i: f"{random_text(300 + i, i)} {short_passage} {random_text(400 + i, 9)}"
        for i in range(14)
    }
    texts |= {200 + i: random_text(500 + i, 400, vocabulary=2) for i in range(6)}
    texts |= {300 + i: random_text(7, 70) for i in range(40)}
    texts |= {
        -1: None,
        -2: "",
        -3: " \n",
        -4: "ha " * 90,
        -5: "a\xa0b é",
        -6: random_text(8, 40_000) + " " + passage,
    }
    actual = {
        doc_id: (
            row.n_words,
            row.n_removed,
            {i for span in row.removed for i in range(*span)},
            row.text,
        )
        for doc_id, row in collect_by_id(
            remove_repeated_passages(make_documents(spark, texts), window)
        ).items()
    }
    assert actual == brute_force_dedup(texts, window)


def test_query_matches_reference_sql(spark, tiny):
    assert_same_rows(
        queries.strip_repeated_passages(spark, tiny),
        query_duckdb(tiny, queries_sql.WORDS_OUTSIDE_REPEATS),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(empty_documents(spark)).collect() == []
