"""Label samples as disease or healthy based on their metadata or names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.text import (
    regexp_extract_or_null,
    contains_any,
    translate,
    trim,
)
from targetrank.operators.joins import lookup
from targetrank.operators.protocols import PROTOCOLS, Protocols
from targetrank.schemas import COHORT_KEY

DISEASE = "disease"
HEALTHY = "healthy"
REVIEW = "REVIEW"

# Each list holds (label, pattern or phrases) rules in priority order; the first match applies.
TITLE_PATTERNS = [(DISEASE, "^(NAFL|NASH)"), (HEALTHY, "^(Normal-weight|Obese)")]
CHARACTERISTIC_PHRASES = [
    (HEALTHY, ["nas score: 0", "nas:0"]),
    (DISEASE, ["nas score:", "nas:"]),
    (HEALTHY, ["healthy", "normal", "control"]),
    (DISEASE, ["nash", "nafld", "masld", "steatosis", "fibrosis", "cirrhosis"]),
]
DIAGNOSIS_PATTERNS = [
    ("NASH", "nash"),
    ("NAFL", "nafl"),
    ("Obese", "obese"),
    ("Healthy", "healthy|normal weight|control"),
]
SAMPLE_NAME_PATTERNS = [
    ("NASH", "NASH"),
    ("NAFL", "NAFL"),
    ("Obese", "OBESE|^OB_"),
    ("Healthy", "HEALTHY|CTRL|CONTROL|^H_"),
]
STAGES = {
    "NASH": "NASH",
    "NAFL": "NAFL",
    "Obese": "Control",
    "Healthy": "Control",
    REVIEW: REVIEW,
}

# The highest histology scores that still count as healthy.
HEALTHY_ACTIVITY = 1
HEALTHY_FIBROSIS = 0


def label_samples(sample_metadata: DataFrame) -> DataFrame:
    """Add the two histology scores and a label column for each of the four rules, null if nothing matches.

    ``by_prefix`` uses the title and ``by_first_match`` uses the first characteristic with a known
    phrase. ``by_activity`` and ``by_fibrosis`` each use one score and fall back to the other.
    """
    characteristics = F.transform("characteristics", F.lower)

    def label_by_phrase(text: Column) -> Column:
        return _first_matching_label(
            (label, contains_any(text, phrases))
            for label, phrases in CHARACTERISTIC_PHRASES
        )

    def extract_last_score(name: str) -> Column:
        matches = F.transform(
            characteristics,
            lambda text: regexp_extract_or_null(text, rf"{name}[:\s]+([0-9]+)"),
        )
        return F.try_element_at(F.array_compact(matches), F.lit(-1)).try_cast("bigint")

    def label_by_score(score_column: str, max_healthy_score: int) -> Column:
        is_healthy = F.col(score_column) <= max_healthy_score
        return _first_matching_label([(HEALTHY, is_healthy), (DISEASE, ~is_healthy)])

    activity = label_by_score("nas_score", HEALTHY_ACTIVITY)
    fibrosis = label_by_score("fibrosis_stage", HEALTHY_FIBROSIS)
    return sample_metadata.withColumns(
        {
            "nas_score": extract_last_score("nafld activity score"),
            "fibrosis_stage": extract_last_score("fibrosis stage"),
            "by_prefix": _first_matching_pattern_label(F.col("title"), TITLE_PATTERNS),
            "by_first_match": F.get(
                F.array_compact(F.transform(characteristics, label_by_phrase)), 0
            ),
        }
    ).withColumns(
        {
            "by_activity": F.coalesce(activity, fibrosis),
            "by_fibrosis": F.coalesce(fibrosis, activity),
        }
    )


def align_samples(
    samples: DataFrame, labelled_metadata: DataFrame, protocols: Protocols = PROTOCOLS
) -> DataFrame:
    """Add a ``label`` to count file samples, matching by name and then by position as their protocol specifies.

    Unmatched samples get a null label; labels are never guessed.
    """
    name_exprs = [
        f"""named_struct('count_format', '{count_format}', 'sample_id', {field},
            'label', {protocol.label_rule}, 'preference',
            array({priority}, {'-' if protocol.last_name_wins else ''}sample_pos))"""
        for count_format, protocol in protocols.items()
        for priority, field in enumerate(protocol.name_fields)
    ]
    position_exprs = [
        f"named_struct('count_format', '{count_format}', 'placed', {protocol.label_rule})"
        for count_format, protocol in protocols.items()
        if protocol.by_position
    ]
    if name_exprs:
        labels_by_name = (
            labelled_metadata.selectExpr(
                "dataset_id", f"inline(array({', '.join(name_exprs)}))"
            )
            .filter("label IS NOT NULL")
            .groupBy(*COHORT_KEY, "sample_id")
            .agg(F.expr("min_by(label, preference) AS named"))
        )
        samples = lookup(samples, labels_by_name, [*COHORT_KEY, "sample_id"])
    if position_exprs:
        labels_by_position = labelled_metadata.selectExpr(
            "dataset_id", "sample_pos", f"inline(array({', '.join(position_exprs)}))"
        )
        samples = lookup(samples, labels_by_position, [*COHORT_KEY, "sample_pos"])
    label_columns = [name for name in ("named", "placed") if name in samples.columns]
    return samples.withColumn("label", F.coalesce(*label_columns)).drop(*label_columns)


def build_sheet_from_metadata(sample_metadata: DataFrame) -> DataFrame:
    """Build a sample sheet, deriving each sample's diagnosis and stage from its last characteristic."""
    characteristic = F.try_element_at("characteristics", F.lit(-1))
    return sample_metadata.select(
        "dataset_id",
        "sample_pos",
        F.col("title").alias("sample_id"),
        *_diagnosis_columns(F.lower(characteristic), DIAGNOSIS_PATTERNS),
        characteristic.alias("characteristic"),
    )


def build_sheet_template(samples: DataFrame) -> DataFrame:
    """Build a sample sheet template to be filled in manually."""
    return samples.selectExpr(
        *COHORT_KEY,
        "sample_pos",
        "sample_id",
        "'TODO' AS disease_label",
        "'TODO' AS disease_stage",
    )


def build_sheet_from_names(samples: DataFrame) -> DataFrame:
    """Build a sample sheet with labels inferred from sample names, marking unmatched samples for review."""
    diagnosis = _diagnosis_columns(F.upper(trim("sample_id")), SAMPLE_NAME_PATTERNS)
    return samples.select(*COHORT_KEY, "sample_pos", "sample_id", *diagnosis)


def _diagnosis_columns(
    text: Column, patterns: Iterable[tuple[str, str]]
) -> list[Column]:
    label = F.coalesce(_first_matching_pattern_label(text, patterns), F.lit(REVIEW))
    return [
        label.alias("disease_label"),
        translate(label, STAGES).alias("disease_stage"),
    ]


def _first_matching_pattern_label(
    text: Column, patterns: Iterable[tuple[str, str]]
) -> Column:
    return _first_matching_label(
        (label, text.rlike(pattern)) for label, pattern in patterns
    )


def _first_matching_label(rules: Iterable[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(condition, label) for label, condition in rules])
