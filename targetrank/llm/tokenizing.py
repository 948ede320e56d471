"""Batch tokenization with a word-level cache.

Subword tokenizers never merge across certain boundaries. When these can be derived from the tokenizer's
definition, texts are split on them, and each distinct word is encoded once and cached. Other tokenizers fall
back to encoding whole texts. Both paths produce the same ids as the underlying tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from targetrank.llm.batches import (
    as_objects,
    sizes_to_bounds,
    pack_binary,
    unpack_binary,
)

ID_TYPE = "<u4"
# About 200 MB.
MAX_CACHED_WORDS = 1_300_000
WORDS_PER_CALL = 500
# SentencePiece's space marker.
PIECE_SPACE = "▁"


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.fullmatch(pattern, bytes([code]))) for code in range(256)])


_SPACE = _byte_class(rb"\s")
# Bytes that cannot start a whitespace character; C2 and E1 to E3 are the UTF-8 lead bytes of the Unicode spaces.
_VISIBLE = _byte_class(rb"[^\x00-\x20\xc2\xe1-\xe3]")
_ALPHANUMERIC = _byte_class(rb"[A-Za-z0-9]")
_PUNCTUATION = _byte_class(rb"[.,;:!?]")
# Byte-level vocabularies represent non-printable bytes as code points starting at U+0100.
_HIDDEN_BYTES = dict(
    enumerate(
        np.flatnonzero(~_byte_class(rb"[!-~\xa1-\xac\xae-\xff]")).tolist(), start=0x100
    )
)


class Encoder:
    """Encodes texts using a ``tokenizers`` definition, without adding special tokens.

    A special token string in a text is encoded as that token, or as plain text if ``escape_special`` is set.
    """

    def __init__(
        self,
        definition: str,
        escape_special: bool = False,
        max_words: int = MAX_CACHED_WORDS,
    ):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(token.special for token in added_tokens)
        )
        self._escape_special = escape_special
        self._special_names = (
            ""
            if escape_special
            else "|".join(rf"\Q{token.content}\E" for token in added_tokens)
        )
        self._memory = _WordCache(max_words)

    @cached_property
    def spellings(self) -> pa.Array:
        """The raw bytes of each token in a byte-level vocabulary, indexed by id."""
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        decoded = (
            id_to_token.get(token_id, "").translate(_HIDDEN_BYTES)
            for token_id in range(max(id_to_token) + 1)
        )
        return pa.array(
            [token.encode("latin-1", "replace") for token in decoded], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids, packed as little-endian 32-bit integers."""
        # This setting is lost when the tokenizer is serialized to a worker.
        self._tokenizer.encode_special_tokens = self._escape_special
        if not self._by_word:
            return self._encode_whole(texts)
        if (
            self._special_names
            and (
                has_special := pc.match_substring_regex(texts, self._special_names)
            ).true_count
        ):
            plain_text_ids = self.encode(pc.if_else(has_special, "", texts))
            return pc.replace_with_mask(
                plain_text_ids,
                has_special,
                self._encode_whole(texts.filter(has_special)),
            )
        return self._memory.encode(texts, self._cuts, self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        def encode_batch(batch: np.ndarray) -> list[int]:
            encode = self._tokenizer.encode_batch_fast
            return encode(
                [list(map(bytes.decode, batch))],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0].ids

        return _group_tokens_by_word(
            chain.from_iterable(map(encode_batch, _batch_words(words))),
            self.spellings,
            list(map(len, words)),
        )

    @staticmethod
    def _cuts(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where the byte-level pre-tokenizer is guaranteed to split."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _SPACE[data[:-1]] & _VISIBLE[data[1:]]
        is_boundary[text_bounds - 1] = False
        is_boundary[1:-1] |= _ALPHANUMERIC[data[:-1]] & _PUNCTUATION[data[1:]]
        return is_boundary


class PieceEncoder:
    """Encodes texts using a SentencePiece model, without adding control tokens."""

    def __init__(self, model: bytes, max_words: int = MAX_CACHED_WORDS):
        self._model = model = SentencePieceProcessor(model_proto=model)
        pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace(PIECE_SPACE, " ").encode()
            )
            for piece_id, piece in pieces
        ]
        self.spellings = pa.array(piece_bytes, pa.binary())
        # Byte pairs that can occur within one token: those adjacent in some piece or in a UTF-8 character.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for pair in set(chain.from_iterable(map(pairwise, piece_bytes))):
            self._joins[pair] = True
        # Words can be encoded independently if normalization only adds a leading space and the model has byte fallback.
        probe_text = "  ".join(map(chr, range(1, 0xD800))) + "éﬁＡ "
        self._by_word = (
            model.normalize(probe_text) == f" {probe_text}".replace(" ", PIECE_SPACE)
            and model.is_byte(model.piece_to_id("<0x0A>"))
            and not any(b"\n" in piece for piece in piece_bytes if len(piece) > 1)
        )
        self._memory = _WordCache(max_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids, packed as little-endian 32-bit integers."""
        if not self._by_word:
            encodings = self._model.encode(texts.to_pylist(), num_threads=1)
            return pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in encodings], pa.binary()
            )
        prefixed_texts = add_leading_space(
            pc.replace_substring(texts, PIECE_SPACE, " ")
        )
        return self._memory.encode(prefixed_texts, self._cuts, self._encode_words)

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode words with newline delimiters, which prevent merges across words or with the model's leading space."""
        encodings = (
            self._model.encode(b"\n".join([b"", *batch]).decode())[1:]
            for batch in _batch_words(words)
        )
        sizes = np.column_stack([np.ones(len(words), np.int64), list(map(len, words))])
        return _group_tokens_by_word(
            chain.from_iterable(encodings), self.spellings, sizes.ravel()
        )[1::2]

    def _cuts(self, data: np.ndarray, _text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary


def add_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )


class _WordCache:
    """Caches token ids by word. The whole cache is cleared once it exceeds ``max_words`` entries."""

    def __init__(self, max_words: int):
        self._known: dict[bytes, bytes] = {}
        self._max_words = max_words

    def encode(
        self,
        texts: pa.Array,
        find_boundaries: Callable,
        encode_words: Callable[[np.ndarray], pa.Array],
    ) -> pa.Array:
        data, text_bounds = unpack_binary(texts, np.uint8)
        is_boundary = find_boundaries(data, text_bounds)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_bounds).dictionary_encode()
        distinct_words = as_objects(words.dictionary)
        if len(self._known) > self._max_words:
            self._known.clear()
        encoded = pa.array(list(map(self._known.get, distinct_words)), pa.binary())
        if encoded.null_count:
            uncached_words = distinct_words[as_objects(encoded.is_null())]
            new_encodings = encode_words(uncached_words)
            self._known.update(zip(uncached_words, as_objects(new_encodings)))
            encoded = pc.replace_with_mask(encoded, encoded.is_null(), new_encodings)
        ids, id_bounds = unpack_binary(encoded.take(words.indices), ID_TYPE)
        return pack_binary(ids, id_bounds[np.searchsorted(word_bounds, text_bounds)])


def _batch_words(words: np.ndarray) -> Iterator[np.ndarray]:
    return (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    )


def _group_tokens_by_word(
    tokens: Iterator[int], token_bytes: pa.Array, word_sizes: np.ndarray | list[int]
) -> pa.Array:
    """Group consecutive token ids into one row per word, given each word's size in bytes."""
    ids = np.fromiter(tokens, ID_TYPE)
    token_bounds = sizes_to_bounds(pc.binary_length(token_bytes).to_numpy()[ids])
    return pack_binary(ids, np.searchsorted(token_bounds, sizes_to_bounds(word_sizes)))
