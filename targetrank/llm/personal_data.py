"""Detect and mask personal data (PII).

Four regexes match email addresses, IP addresses, card numbers and phone numbers in standard formats. A
conditional random field over word shapes (:mod:`targetrank.llm.shape_tagger`) detects any other formats it was
trained on, such as national phone numbers, account numbers or obfuscated email addresses. Documents are
processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from targetrank.llm.batches import iter_text_chunks
from targetrank.llm.corpus import prepare_valid_utf8_texts
from targetrank.llm.shape_tagger import ShapeTagger, Span


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_valid_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. Entry order breaks ties between spans with the same start offset.
# The email regex also matches a local part with no domain, which the validator then rejects. This avoids
# retrying the match at every suffix, which would take quadratic time.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


def find_personal_data(
    documents: DataFrame, tagger: ShapeTagger, masked: bool = False
) -> DataFrame:
    """Return the PII ``spans`` for each ``(doc_id, text)`` row, plus the masked ``text`` if ``masked`` is set.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``learned`` flag that
    marks tagger predictions. Each regex yields leftmost non-overlapping matches, and matches that fail validation
    are dropped. Predicted spans are added unless a regex span fully covers them. Spans of different kinds may
    overlap. They are sorted by start offset, then by ``PATTERNS`` order, with predicted spans last on ties.

    Null or empty text yields no spans. Rows with a null ID are dropped, rows are deduplicated by ID, and other
    columns are ignored. Time and memory are linear in the text length.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "spans": _SPANS_TYPE}
        | ({"text": pa.string()} if masked else {})
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            spans_by_row = _find_all_spans(chunk["text"], tagger)
            columns = [chunk["doc_id"], pa.array(spans_by_row, _SPANS_TYPE)]
            if masked:
                columns.append(
                    pa.array(
                        map(mask, chunk["text"].to_pylist(), spans_by_row), pa.string()
                    )
                )
            yield pa.record_batch(columns, schema)

    return prepare_valid_utf8_texts(documents).mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the ``PATTERNS`` matches that pass validation, sorted by start offset."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def mask(text: str, spans: Iterable[tuple]) -> str:
    """Replace each span with ``[KIND]``, merging overlaps under the first span's kind. Spans must be sorted."""
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_all_spans(texts: pa.Array, tagger: ShapeTagger) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans_by_row[row_idx] += [
            (*span, False) for span in find_pattern_spans(texts[row_idx].as_py())
        ]
    for row_idx, span in tagger.spans(texts):
        spans_by_row[row_idx].append((*span, True))
    return [list(_drop_covered_learned_spans(spans)) for spans in spans_by_row]


def _drop_covered_learned_spans(spans: list[tuple]) -> Iterator[tuple]:
    max_end = 0
    for kind, start, end, is_learned in sorted(spans, key=lambda span: span[1]):
        if not is_learned or end > max_end:
            max_end = max(max_end, end)
            yield kind, start, end, is_learned
