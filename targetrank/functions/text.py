"""Cleaning, parsing and formatting of text columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def unquote(text: Column | str) -> Column:
    """Trim ``text``, then strip leading and trailing double quotes."""
    return F.btrim(trim(text), F.lit('"'))


def trim_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` from ``text``, or return null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def to_number(text: Column | str, quoted: bool = False) -> Column:
    """Parse a finite decimal as a double, or return null. A plain cast also accepts ``NaN``, ``1d`` and ``0x1p3``."""
    padding = r'\s*+"*+\s*+' if quoted else r"\s*+"
    value = F.regexp_extract(
        text, rf"(?U)^{padding}({DECIMAL_PATTERN}){padding}\z", 1
    ).try_cast("double")
    # Modulo infinity preserves finite values and turns overflows into NaN, so the text is parsed only once.
    return F.nanvl(value % float("inf"), F.lit(None))


def to_integer(text: Column | str) -> Column:
    """Parse a signed integer of up to 18 digits, or return null."""
    return F.regexp_extract(text, rf"(?U)^\s*+({INTEGER_PATTERN})\s*+\z", 1).try_cast(
        "bigint"
    )


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``phrases`` as a literal substring."""
    return text.rlike("|".join(rf"\Q{phrase}\E" for phrase in phrases))


def translate(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(entries), key) if entries else F.lit(None)


def strip_bullets(text: Column | str) -> Column:
    """Trim ``text`` and strip a leading bullet (U+2022), ``-`` and ``*``, at most once each and in that order."""
    return trim(F.regexp_replace(text, r"(?U)^\s*+•?\s*+-?\s*+\*?", ""))


def shorten(text: Column | str, width: int) -> Column:
    """Collapse whitespace and, if the result exceeds ``width``, truncate at a word boundary with an ellipsis."""
    line = F.regexp_replace(trim(F.coalesce(text, F.lit(""))), r"(?U)\s+", " ")
    truncated = F.regexp_extract(line, f"^(.{{0,{width - 1}}}) ", 1)
    return F.when(F.length(line) <= width, line).otherwise(
        F.concat(truncated, F.lit("…"))
    )


def two_decimals(value: Column) -> Column:
    """Format ``value`` as a string with exactly two decimal places, rounding half up."""
    return value.try_cast("decimal(38, 2)").cast("string")


def to_integer_string(value: Column) -> Column:
    """Truncate ``value`` to an integer and format it as a string."""
    return value.try_cast("bigint").cast("string")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(*[F.lit(part) if isinstance(part, str) else part for part in parts])


def format_serial_id(prefix: str, number: Column, min_digits: int) -> Column:
    """Format an id as ``prefix`` followed by ``number``, zero-padded to ``min_digits`` and never truncated."""
    text = number.cast("string")
    return concat_text(
        prefix, F.lpad(text, F.greatest(F.length(text), F.lit(min_digits)), "0")
    )


def max_serial_number(identifier: Column | str, prefix: str) -> Column:
    """Aggregate ids of the form ``<prefix><digits>`` to their highest serial number, or 0 if none match."""
    number = regexp_extract_or_null(identifier, rf"^\Q{prefix}\E([0-9]+)\z").try_cast(
        "decimal(37, 0)"
    )
    return F.coalesce(F.max(number), F.lit(0))
