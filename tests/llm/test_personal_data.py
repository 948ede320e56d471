"""Test the CRF against brute-force enumeration, the PII patterns against reference regexes, and held-out accuracy.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from targetrank.llm import queries
from targetrank.llm.chains import SequenceBatch
from targetrank.llm.optimising import minimise
from targetrank.llm.personal_data import find_personal_data, find_pattern_spans
from targetrank.llm.shape_tagger import fit_tagger
from tests.llm.support import (
    collect_by_id,
    make_documents,
    empty_documents,
    random_text,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
PII_TEMPLATES = [
    ("telephone", "(###) ###-####"),
    ("telephone", "+# ### ### ####"),
    ("account", "#### #### #### ####"),
    ("identity", "###-##-####"),
    ("mailbox", "rené [at] example [dot] org"),
    *(
        (None, template)
        for template in [
            "####",
            "#### ####",
            "####-##-##",
            "###",
            "(####)",
            "#.#.#",
            "[note]",
        ]
    ),
]


def sentence(seed):
    """Generate a random sentence and its labelled PII spans."""
    rng = random.Random(seed)
    kind, template = rng.choice(PII_TEMPLATES)
    value = re.sub("#", lambda _: str(rng.randrange(10)), template)
    prefix = f"{random_text(seed, rng.randrange(5))} {rng.choice(['', 'çà ', '😀 ', '<'])}".lstrip()
    text = f"{prefix}{value}{rng.choice(['', '', '.', ',', '>!'])} {random_text(-seed, rng.randrange(5))}"
    return text, [(kind, len(prefix), len(prefix + value))] if kind else []


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("no span", [None, ("identity", None, 3), ("identity", 50, 60)]),
        sentence(1),
    ]
    return spark.createDataFrame(
        [*map(sentence, range(1, 700)), *edge_cases], LABELLED_SCHEMA
    ).selectExpr("*", "1 AS kind")


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled)


@pytest.mark.parametrize("lengths", [[3, 1, 0, 5, 3, 2], [1], []])
def test_viterbi_and_forward_backward_match_brute_force(lengths):
    rng = np.random.default_rng(1)
    bounds = np.cumsum([0, *lengths])
    emissions = rng.normal(size=(bounds[-1], 3))
    transitions = 2 * rng.normal(size=(3, 3))
    best_labels = []
    log_partition = 0
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        scores = emissions[np.arange(start, end), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        best_labels += paths[scores.argmax()].tolist()
        log_partition += np.logaddexp.reduce(scores)
        for path, probability in zip(
            paths, np.exp(scores - np.logaddexp.reduce(scores))
        ):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert (
        SequenceBatch(bounds).best_labels(emissions, transitions).tolist()
        == best_labels
    )
    for actual, expected in zip(
        SequenceBatch(bounds).expectations(emissions, transitions),
        (log_partition, marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_minimise_solves_ill_conditioned_problem():
    scales = np.logspace(0, 3, 20)
    target = np.arange(20.0)
    solution = minimise(
        lambda w: (1 + (scales * (w - target) ** 2).sum(), 2 * scales * (w - target)),
        20,
        500,
        1e-14,
    )
    np.testing.assert_allclose(solution, target, atol=1e-4)


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (1٣",
                "a@b.c",
                "1.2",
                ".255",
                ".256",
                "0000",
                "+1 234",
                "4111111111111111",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_detects_held_out_spans_with_exact_boundaries(spark, tagger):
    held_out = {seed: sentence(seed) for seed in range(1000, 1500)}
    predictions = collect_by_id(
        find_personal_data(
            make_documents(spark, {i: text for i, (text, _) in held_out.items()}),
            tagger,
        )
    )
    n_correct = sum(
        [span[1:3] for span in predictions[i].spans] == [s[1:] for s in spans]
        for i, (_, spans) in held_out.items()
    )
    assert n_correct >= 0.98 * len(held_out)
    learned_kinds = {
        span.kind for row in predictions.values() for span in row.spans if span.learned
    }
    assert learned_kinds == {"telephone", "account", "identity", "mailbox"}


def test_report_keeps_pattern_spans_and_adds_learned_spans(spark, labelled):
    texts = {
        1: None,
        2: "",
        3: random_text(3, 200),
        4: "é😀 a.b@example.com, 10.0.0.256 10.0.0.1 and +1 555 010 0199.",
        5: "4111111111111111@example.com\n1.2.3.4@example.com",
        6: "é😀 call (555) 010-0199, or\n000-12-3456\n",
    }
    report = collect_by_id(
        queries.personal_data_report(make_documents(spark, texts), labelled)
    )
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        base_spans = reference_spans(texts[doc_id] or "")
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        )
        assert row.spans == (
            format_spans(base_spans) if doc_id != 6 else "telephone:8:22,identity:27:38"
        )


def test_masks_pii_after_very_long_lines_and_words(spark, tagger):
    prefixes = {
        1: random_text(1, 60_000),
        2: "a" * 500_000,
        3: f"{'0' * 200_000}.1.2.300 {random_text(3, 3)}",
    }
    texts = {
        doc_id: f"{prefix} to 000-12-3456 or 1.2.3.4@example.com."
        for doc_id, prefix in prefixes.items()
    }
    masked = collect_by_id(
        find_personal_data(make_documents(spark, texts), tagger, masked=True)
    )
    assert {
        i: row.text.removeprefix(prefixes[i]) for i, row in masked.items()
    } == dict.fromkeys(texts, " to [IDENTITY] or [EMAIL].")


def test_handles_empty_training_set_and_empty_input(spark, tagger):
    untrained_tagger = fit_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    (row,) = find_personal_data(
        make_documents(spark, {1: "000-12-3456 a@example.com"}), untrained_tagger
    ).collect()
    assert row.spans == [("email", 12, 25, False)]
    assert find_personal_data(empty_documents(spark), tagger).collect() == []
