"""Tests for Lyndon arrays and maximal runs, checked against brute-force implementations."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from targetrank.errors import InvalidInput
from targetrank.llm import queries
from targetrank.llm.periodic_runs import collapse_runs, lyndon_array, find_maximal_runs
from tests.llm.support import (
    collect_by_id,
    make_documents,
    empty_documents,
    random_text,
)

# Concatenate short repeated blocks to generate overlapping and nested runs.
SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 5)), max_size=6
).map(
    lambda blocks: [
        symbol for block, n_repeats in blocks for symbol in block * n_repeats
    ]
)


def brute_force_runs(words, min_length=6, min_exponent=4):
    """Find maximal runs by trying every period at every start, keeping the smallest period for each span."""
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, min_exponent * period):
                    period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: -run[1], default=None)
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    runs_csv = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    metrics = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *metrics,
        *(hashlib.sha256(data).hexdigest() for data in (runs_csv, collapsed_text)),
        len(dropped_positions),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES)
def test_lyndon_array_equals_distance_to_next_smaller_suffix(symbols):
    ends = range(len(symbols) + 1)
    expected = [
        next(end for end in ends[start:] if symbols[end:] < symbols[start:]) - start
        for start in ends[:-1]
    ]
    assert lyndon_array(symbols).tolist() == expected


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES, st.integers(1, 3), st.integers(2, 7), st.integers(2, 4))
def test_maximal_runs_match_brute_force(symbols, n_repeats, min_length, min_exponent):
    actual = find_maximal_runs(
        np.array(symbols * n_repeats, np.int64), min_length, min_exponent
    )
    assert [(s, n, p) for s, p, n in actual.tolist()] == brute_force_runs(
        symbols * n_repeats, min_length, min_exponent
    )


def test_report_matches_brute_force(spark):
    rng = random.Random(1)
    texts = {
        i: random_text(i, rng.randrange(150), vocabulary=rng.choice([2, 3, 40]))
        for i in range(150)
    }
    texts |= {
        200: None,
        201: "",
        202: " \t\n",
        203: "a a a a a",
        204: "a a a",
        205: "a\ta\na\x0ba\x0ca\r\n a ",
        206: "é\xa0b " * 6 + "x " + "A a " * 4,
        207: "x " * 7 + "between " + "y " * 7,
        208: ("b " * 6 + "c ") * 4 + "b b",
        209: f"{random_text(1, 30)} "
        + f"{random_text(2, 45)} " * 4
        + random_text(3, 30),
    }
    report = collect_by_id(queries.periodic_run_report(make_documents(spark, texts)))
    expected = {
        i: expected_report(i, (text or "").encode().split())
        for i, text in texts.items()
    }
    assert {i: tuple(row) for i, row in report.items()} == expected
    assert [report[i].n_runs for i in range(200, 210)] == [0, 0, 0, 0, 0, 1, 2, 2, 5, 1]


def test_very_long_runs_collapse_to_first_period(spark):
    passage = " ".join(f"w{i}" for i in range(30_000))
    collapsed = collect_by_id(
        collapse_runs(
            make_documents(spark, {1: "again " * 300_000, 2: f"{passage} " * 5 + "end"})
        )
    )
    assert tuple(collapsed[1]) == (1, 300_000, 299_999, [(0, 300_000, 1)], "again")
    assert (collapsed[2].runs, collapsed[2].text) == (
        [(0, 150_000, 30_000)],
        f"{passage} end",
    )


def test_empty_input_returns_no_rows_and_min_exponent_below_two_raises(spark):
    assert queries.periodic_run_report(empty_documents(spark)).collect() == []
    with pytest.raises(InvalidInput):
        collapse_runs(empty_documents(spark), min_exponent=1)
