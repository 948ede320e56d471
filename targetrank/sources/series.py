"""Parse sample metadata from GEO series matrix files, which hold one attribute per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.lists import collect_ordered_list
from targetrank.functions.text import to_number, trim, trim_to_null, unquote
from targetrank.operators.ordering import first_per_key, add_row_numbers
from targetrank.schemas import FILE_KEY

SUFFIX = "series_matrix.txt.gz"

# Line keys of the series matrix format.
ATTRIBUTES = {
    "accession": "!Sample_geo_accession",
    "title": "!Sample_title",
    "source_name": "!Sample_source_name_ch1",
}
CHARACTERISTICS = "!Sample_characteristics_ch1"

_SAMPLE_COLUMNS = ["dataset_id", "sample_pos", "accession", "title"]


def is_attribute() -> Column:
    """Return a predicate matching the lines that :func:`parse_samples_by_file` reads."""
    key = F.substring_index(trim("line"), "\t", 1)
    return F.col("file_name").endswith(SUFFIX) & key.isin(
        *ATTRIBUTES.values(), CHARACTERISTICS
    )


def parse_numbered_samples(lines: DataFrame) -> DataFrame:
    """Number the samples from :func:`parse_samples_by_file` within each dataset, by file name and column position."""
    return add_row_numbers(
        parse_samples_by_file(lines), ["dataset_id"], ["file_name", "place"]
    ).selectExpr(
        "dataset_id",
        "CAST(position AS int) AS sample_pos",
        *ATTRIBUTES,
        "characteristics",
    )


def parse_samples_by_file(lines: DataFrame) -> DataFrame:
    """Return one record per series file and accession, with its column position in ``place``.

    If an attribute is repeated, its last line is used. All characteristics lines are kept, in file order.
    """
    key, value = F.col("key"), F.col("value")
    deduplicated = first_per_key(
        _parse_series_lines(lines).filter(
            key.isin(*ATTRIBUTES.values(), CHARACTERISTICS)
        ),
        [*FILE_KEY, "key", F.when(key == CHARACTERISTICS, F.col("line_no"))],
        [F.desc("line_no")],
    )
    return (
        deduplicated.select(
            *FILE_KEY, "key", "line_no", F.posexplode("cells").alias("place", "value")
        )
        .filter("place > 0")
        .withColumn("value", unquote("value"))
        .groupBy(*FILE_KEY, "place")
        .agg(
            *[
                F.max(F.when(key == line_key, value)).alias(name)
                for name, line_key in ATTRIBUTES.items()
            ],
            collect_ordered_list(
                F.when(key == CHARACTERISTICS, value), "line_no"
            ).alias("characteristics"),
        )
        .filter("accession IS NOT NULL")
    )


def with_traits(samples: DataFrame) -> DataFrame:
    """Parse the ``name: value`` characteristics from :func:`parse_numbered_samples` into a ``traits`` array.

    Each ``attribute`` is the lowercased name with whitespace replaced by underscores. If an attribute
    has several values, the last is kept, even if it is blank.
    """

    def parse_trait(text: Column) -> Column:
        colon_pos = F.instr(text, ":")
        attribute = F.regexp_replace(
            F.lower(trim(F.left(text, colon_pos - 1))), r"(?U)\s+", "_"
        )
        return F.struct(
            attribute.alias("attribute"),
            trim_to_null(F.substr(text, colon_pos + 1)).alias("value"),
        )

    named_traits = F.filter(
        F.transform("characteristics", parse_trait), lambda trait: trait.attribute != ""
    )
    dedup_expr = "filter(traits, (found, i) -> array_position(traits.attribute, found.attribute) = i + 1) AS traits"
    return samples.select(
        *_SAMPLE_COLUMNS, F.reverse(named_traits).alias("traits")
    ).selectExpr(*_SAMPLE_COLUMNS, dedup_expr)


def explode_traits(samples: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_traits` to one row per sample and attribute, adding ``numeric_value``."""
    return samples.select(*_SAMPLE_COLUMNS, F.inline("traits")).withColumn(
        "numeric_value", to_number("value")
    )


def pivot_traits(samples: DataFrame) -> DataFrame:
    """Pivot to one row per sample and one column per attribute. Conflicting column names get a colon suffix."""
    attribute_names = samples.select(F.explode("traits.attribute")).distinct()
    trait_map = F.map_from_entries("traits")
    columns = [
        trait_map[name].alias(f"{name}:" if name in _SAMPLE_COLUMNS else name)
        for (name,) in sorted(attribute_names.collect())
    ]
    return samples.select(*_SAMPLE_COLUMNS, *columns)


def find_incomplete_files(lines: DataFrame) -> DataFrame:
    """Return the series files that are missing titles or characteristics."""

    def has_attribute(line_key: str) -> Column:
        return F.bool_or(F.col("key").eqNullSafe(line_key) & (F.size("cells") > 1))

    return (
        _parse_series_lines(lines)
        .groupBy(FILE_KEY)
        .agg(
            has_attribute(ATTRIBUTES["title"]).alias("has_titles"),
            has_attribute(CHARACTERISTICS).alias("has_characteristics"),
        )
        .filter("NOT (has_titles AND has_characteristics)")
    )


def _parse_series_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("file_name").endswith(SUFFIX))
        .select(*FILE_KEY, "line_no", F.split(trim("line"), "\t").alias("cells"))
        .withColumn("key", F.expr("cells[0]"))
    )
