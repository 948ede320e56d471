"""Test token alignment against the underlying tokenizers and a brute-force comparison of byte ranges."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from targetrank.llm import queries, token_alignment
from targetrank.llm.token_alignment import (
    align_tokens,
    count_links,
    label_groups,
    score_link_agreement,
)
from targetrank.llm.tokenizing import PieceEncoder
from tests.llm.support import (
    collect_by_id,
    make_documents,
    empty_documents,
    random_text,
)
from tests.support import read_table

FRAGMENTS = [
    *" \n\t\r\x00.,!'sa1é\xa0 �ﬁ漢😀▁",
    "  ",
    "word",
    "the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


def files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (queries.TOKENIZER_FILE, queries.SENTENCEPIECE_FILE)
    ]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=files()[1])


def tokenize_with_offsets(text):
    """Return each tokenizer's tokens as (id, start, end) tuples with byte offsets."""
    a_tokenizer, b_tokenizer = tokenizers()
    b_ids = b_tokenizer.encode(text or "")
    pieces = [b_tokenizer.id_to_piece(i) for i in b_ids]
    piece_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if b_tokenizer.is_byte(i)
            else p.replace("▁", " ").encode()
        )
        for i, p in zip(b_ids, pieces)
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    return [
        [
            (i, *span)
            for i, span in zip(ids, pairwise(accumulate(map(len, tokens), initial=0)))
        ]
        for ids, tokens in ((encoded.ids, encoded.tokens), (b_ids, piece_bytes))
    ]


def brute_force_alignment(texts):
    tokenized = {doc_id: tokenize_with_offsets(text) for doc_id, text in texts.items()}
    links = {
        i: [(x, y) for x, x0, x1 in a for y, y0, y1 in b if x0 < y1 and y0 < x1]
        for i, (a, b) in tokenized.items()
    }
    counts = Counter(pair for doc_links in links.values() for pair in set(doc_links))
    max_counts = Counter()
    for (x, _), count in counts.items():
        max_counts[x] = max(max_counts[x], count)
    for doc_id, (a, b) in tokenized.items():
        boundaries = [0, *sorted({end for *_, end in a} & {end for *_, end in b})]
        groups = [
            "|".join(
                ",".join(str(i) for i, start, _ in tokens if low <= start < high)
                for tokens in (a, b)
            )
            for low, high in pairwise(boundaries)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best_links = sum(
            counts[pair] == max_counts[pair[0]] for pair in links[doc_id]
        )
        yield doc_id, len(a), len(b), len(groups), len(
            links[doc_id]
        ), n_best_links, sum(map(counts.get, links[doc_id])), digest


def test_encoder_with_word_cache_matches_sentencepiece():
    encoder = PieceEncoder(Path(files()[1]).read_bytes(), max_words=50)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def check_encoding(texts):
        encoded = encoder.encode(pa.array(["skipped", *texts]).slice(1)).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == tokenizers()[
            1
        ].encode(texts)

    check_encoding()


def test_label_groups_converges_on_very_long_group():
    a_ends = np.array([1, *range(2, 100_001, 2), 100_005])
    b_ends = np.array([*range(1, 100_000, 2), 100_000, 100_005])
    groups, _ = label_groups(a_ends, b_ends)
    assert groups.tolist() == [0, *[1] * 50_000, 2] * 2


@pytest.mark.parametrize("broadcasts", [True, False])
def test_report_matches_brute_force(spark, tiny, settings, monkeypatch, broadcasts):
    if not broadcasts:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", 1)
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(tiny, "documents")
        if len(row["text"]) < 800
    }
    edge_cases = [
        None,
        "",
        " ",
        "a▁b",
        "<|endoftext|> <s></s>",
        "漢字😀 é\n\n\tx  y ",
        "same same",
        "same same",
        "\x00",
    ]
    texts |= {-1 - i: text for i, text in enumerate(edge_cases)}
    report = sorted(
        map(tuple, queries.alignment_report(make_documents(spark, texts)).collect())
    )
    assert report == sorted(brute_force_alignment(texts))
    assert [row for row in report if not row[1]] == [
        (i, 0, 0, 0, 0, 0, 0, "") for i in (-4, -2, -1)
    ]


def test_aligned_groups_cover_same_bytes_in_very_long_text(spark):
    texts = {1: "short", 2: random_text(1, 200_000)}
    for doc_id, row in collect_by_id(
        align_tokens(make_documents(spark, texts).coalesce(1), *files())
    ).items():
        a, b = tokenize_with_offsets(texts[doc_id])
        assert (row.a_ids, row.b_ids) == ([i for i, *_ in a], [i for i, *_ in b])
        a_ends, b_ends = (
            {g: end for g, (*_, end) in zip(*side)}
            for side in ((row.a_groups, a), (row.b_groups, b))
        )
        assert a_ends == b_ends and list(a_ends) == list(range(row.n_groups))
        assert (
            sum(link.occurrences for link in row.links)
            == len(a) + len(b) - row.n_groups
        )


def test_scores_links_using_counts_from_another_corpus(spark):
    counts = count_links(
        align_tokens(make_documents(spark, {1: "the", 2: "the the"}), *files())
    )
    scores = score_link_agreement(
        align_tokens(make_documents(spark, {3: "the cat the"}), *files()), counts
    )
    assert list(map(tuple, scores.collect())) == [(3, 3, 2, 4)]


def test_empty_input_returns_no_rows(spark):
    assert queries.alignment_report(empty_documents(spark)).collect() == []
