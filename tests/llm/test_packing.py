"""Tests that sequence packing preserves the reference tokenizer's ids and respects sequence limits."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from targetrank.errors import InvalidInput
from targetrank.llm import queries
from targetrank.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split_examples,
    bin_pack_sequences,
    assign_pieces_to_sequences,
)
from targetrank.llm.tokenizing import Encoder
from tests.llm.support import make_documents, empty_documents, random_text, table
from tests.support import read_table

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00.,!?'sa1é\xa0\x85\u2003\u3000漢😀",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(
    name: str = queries.TOKENIZER_FILE, escape_special: bool = False
):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    if escape_special:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_check_sequences(
    pieces, limits: SequenceLimits = SequenceLimits()
) -> list[list]:
    """Group pieces by sequence, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece.length for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("escaped", [False, True])
def test_encoder_with_word_cache_matches_reference_tokenizer(name, escaped):
    encoder = Encoder(Path(tokenizer_file(name)).read_text(), escaped)
    reference_encode = load_reference_encoder(name, escaped)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(["skipped", *texts]).slice(1)).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_packs_each_token_exactly_once_with_low_padding(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_table(small, "documents")}
    texts |= {
        -1: None,
        -2: "",
        -3: random_text(1, 60_000),
        -4: " a" * 1023,
        -5: " a" * 1024,
        -6: "a <|endoftext|>",
    }
    pieces = queries.packing_layout(make_documents(spark, texts)).collect()
    encode = load_reference_encoder()
    n_covered = dict.fromkeys(texts, 0)
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts.items()
    }
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            n_covered[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        n_covered[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : n_covered[piece.doc_id]]
        )
    assert n_covered == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert sum(n_covered.values()) > 0.98 * 1024 * len(
        group_and_check_sequences(pieces)
    )


def test_instruction_examples_respect_all_limits_and_round_trip(spark):
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=48)
    encode = load_reference_encoder()
    # Synthetic prompts and responses.
    rows = [
        (i, random_text(i, i % 17) if i % 5 else None, random_text(-i, i % 23))
        for i in range(120)
    ]
    examples_df = table(spark, rows, "doc_id bigint, question string, text string")
    pieces_df = tokenize_and_split_examples(
        examples_df, tokenizer_file(), limits, end_id=50256, prompt_column="question"
    )
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumn("offset", pieces_df.start), limits, pool_size=50
    )
    group_and_check_sequences(assigned_df.collect(), limits)
    segments_by_doc = defaultdict(dict)
    loss_tokens = defaultdict(int)
    for sequence in assemble_sequences(assigned_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for segment in sequence.segments:
            segments_by_doc[segment.doc_id][segment.start] = ids[
                segment.offset : segment.offset + segment.length
            ]
            loss_tokens[segment.doc_id] += segment.loss_tokens
    for doc_id, question, text in rows:
        expected = [*encode(question), *encode(text), 50256]
        assert [
            token for _, ids in sorted(segments_by_doc[doc_id].items()) for token in ids
        ] == expected
        assert loss_tokens[doc_id] == len(encode(text)) + 1
        assert (
            len(segments_by_doc[doc_id]) == 1
            or len(expected) > 128
            or loss_tokens[doc_id] > 48
        )


def test_dot_product_heuristic_pairs_complementary_pieces():
    demand = np.array([[50, 50, 50, 50], [1, 1, 1, 1], [5, 5, 45, 45]], float)
    sequence_ids, offsets = bin_pack_sequences(demand, np.array([100.0, 4, 50]))
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [50, 50, 0, 0])
    with pytest.raises(InvalidInput):
        bin_pack_sequences(demand, np.array([100.0, 4, 40]))


@pytest.mark.parametrize("n_tokens", [1, 10])
def test_packs_many_short_documents_with_low_padding(spark, n_tokens):
    texts = dict.fromkeys(range(40_000 // n_tokens), " a" * (n_tokens - 1))
    assert (
        queries.packing_layout(make_documents(spark, texts))
        .select("sequence_id")
        .distinct()
        .count()
        == 40
    )


def test_bin_packing_matches_reference_implementation():
    rng = np.random.default_rng(1)
    capacity = [64, 4, 32]
    pieces = [
        (int(n), 1, int(rng.integers(min(n, 32) + 1))) for n in rng.integers(1, 40, 300)
    ]
    weights = [sum(sizes) / limit**3 for sizes, limit in zip(zip(*pieces), capacity)]
    pending = dict(enumerate(pieces))
    assignments = {}
    sequence_id = 0
    while pending:
        remaining = capacity
        while candidates := [
            i
            for i, piece in pending.items()
            if all(size <= free for size, free in zip(piece, remaining))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    w * size * free
                    for w, size, free in zip(weights, pieces[i], remaining)
                ),
            )
            assignments[best] = (sequence_id, capacity[0] - remaining[0])
            remaining = [
                free - size for free, size in zip(remaining, pending.pop(best))
            ]
        sequence_id += 1
    assert (
        dict(
            enumerate(
                zip(
                    *bin_pack_sequences(
                        np.array(pieces, float).T, np.array(capacity, float)
                    )
                )
            )
        )
        == assignments
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_layout(empty_documents(spark)).collect() == []
