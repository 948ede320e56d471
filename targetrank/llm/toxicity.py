"""A toxicity classifier with identity-term bias mitigation.

The model is a logistic regression on words and word stems with counterfactual logit pairing (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019). In each labelled sentence, every
identity term is replaced with the others in its category and with a neutral term, and the squared logit
difference is added to the loss. The neutral term prevents all identity terms from sharing one high weight.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.llm.corpus import (
    array_literal,
    let,
    extract_normalized_words,
    sample_rows,
    stage_to_storage,
    prepare_texts,
)
from targetrank.llm.optimising import minimise

# Identity terms by category; terms in the same tuple are counterfactual substitutes for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly"),
)
NEUTRAL_TERM = "someone"
STEM_LENGTHS = range(3, 8)
# A term must be associated with either class by a likelihood-ratio test at about p < 0.001.
MIN_EVIDENCE = 11
TYPICAL_WORDS = 150
MAX_STEPS = 1000


class ToxicityModel(NamedTuple):
    """Model weights for terms (stems, or whole words suffixed with ``$``) and for text length."""

    weights: dict[str, float]
    length_weight: float
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the whole text's toxicity probability as a native Spark expression. Null is treated as empty."""
        # Spark map lookups are linear scans, so the weights are bucketed by CRC32 into many small maps.
        buckets = [{} for _ in range(len(self.weights) // 4 + 1)]
        for term, weight in self.weights.items():
            buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weight
        weights = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, double>>")

        def lookup_weight(term: Column) -> Column:
            return weights[F.crc32(term) % len(buckets)][term]

        def sum_term_scores(terms: Column) -> Column:
            return F.aggregate(
                F.array_distinct(terms),
                F.lit(0.0),
                lambda acc, t: acc + lookup_weight(t) * _log_term_frequency(terms, t),
            )

        def compute_logit(words: Column) -> Column:
            known_terms = _extract_terms(
                words, lambda term: lookup_weight(term).isNotNull()
            )
            return (
                self.bias
                + self.length_weight * _length_feature(words)
                + let(known_terms, sum_term_scores)
            )

        return 1 / (
            1
            + F.exp(
                -let(
                    extract_normalized_words(F.coalesce(text, F.lit(""))), compute_logit
                )
            )
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each ``(doc_id, text)`` for toxicity, returning ``doc_id`` and ``score``.

    A null or empty text is scored as a text with no known terms. Rows with a null id are dropped,
    and rows are deduplicated by id.
    """
    return prepare_texts(documents).select("doc_id", model.score("text").alias("score"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    min_evidence: float = MIN_EVIDENCE,
    ridge: float = 0.05,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on a hash-based sample of at most ``max_rows`` documents that have ``labels`` ``(doc_id, toxic)``.

    Every term whose likelihood-ratio statistic for either class reaches ``min_evidence`` gets a weight, with no cap
    on vocabulary size; 0 selects all terms. Spark aggregates the term counts and counterfactual differences, and the
    solver receives sparse matrices. ``fairness`` is the penalty weight per mention; 0 disables it. Null labels are
    ignored, and a document with conflicting labels is treated as toxic. Without labels every text scores 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    texts = prepare_texts(documents)
    sampled_labels = sample_rows(
        valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi"), max_rows
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism
    sample = stage_to_storage(texts.join(sampled_labels, "doc_id").repartition(cores))
    occurrences = sample.select(
        "doc_id",
        "toxic",
        F.explode(
            _extract_terms(
                extract_normalized_words("text"), lambda term: term.isNotNull()
            )
        ).alias("term"),
    )
    term_counts = stage_to_storage(
        occurrences.groupBy("doc_id", "toxic", "term").count()
    )
    examples = (
        sample.withColumn("length", _length_feature(extract_normalized_words("text")))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["toxic"].to_numpy().astype(float)
    informative_terms = _select_informative_terms(
        term_counts, targets.sum() / max(1, len(targets)), min_evidence
    )
    feature_counts = (
        term_counts.join(informative_terms, "term", "left_semi")
        .orderBy("term", "doc_id")
        .toArrow()
    )
    terms = feature_counts["term"].combine_chunks().dictionary_encode()
    term_to_index = {
        term: index for index, term in enumerate(terms.dictionary.to_pylist())
    }

    row_indices = np.arange(len(targets))
    n_features = len(term_to_index) + 2
    design_matrix = _SparseMatrix(
        np.concatenate(
            [
                np.searchsorted(examples["doc_id"], feature_counts["doc_id"]),
                row_indices,
                row_indices,
            ]
        ),
        np.concatenate(
            [terms.indices, np.repeat([n_features - 2, n_features - 1], len(targets))]
        ),
        np.concatenate(
            [
                np.log2(1 + feature_counts["count"].to_numpy()),
                examples["length"],
                np.ones(len(targets)),
            ]
        ),
    )
    penalty_entries = [
        *((index, index, ridge) for index in range(n_features - 1)),
        (n_features - 1, n_features - 1, ridge / 100),
    ]
    if fairness and identity_terms:
        for first_term, second_term, product in sorted(
            _build_counterfactual_penalty(
                sample, term_to_index, identity_terms
            ).collect()
        ):
            penalty_entries.append(
                (
                    term_to_index[first_term],
                    term_to_index[second_term],
                    2 * fairness * product,
                )
            )
    *weights, length_weight, bias = _fit_logistic_regression(
        design_matrix,
        targets,
        _SparseMatrix(*map(np.array, zip(*penalty_entries))),
        n_features,
    ).tolist()
    return ToxicityModel(dict(zip(term_to_index, weights)), length_weight, bias)


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], n_rows)


def _select_informative_terms(
    term_counts: DataFrame, toxic_rate: float, min_evidence: float
) -> DataFrame:
    class_priors = {"bad": toxic_rate, "(total - bad)": 1 - toxic_rate}
    g_statistic = " + ".join(
        f"if({n} = 0, 0, 2 * {n} * ln({n} / (total * {prior}D)))"
        for n, prior in class_priors.items()
    )
    doc_frequencies = term_counts.groupBy("term").agg(
        F.count_if("toxic").alias("bad"), F.count("*").alias("total")
    )
    return doc_frequencies.filter(F.abs(F.expr(g_statistic)) >= min_evidence)


def _build_counterfactual_penalty(
    sample: DataFrame,
    vocabulary: Iterable[str],
    identity_terms: Sequence[Sequence[str]],
) -> DataFrame:
    """Build the matrix M such that w'Mw is the mean squared logit difference, summed over identity mentions."""
    substitutes = {
        term: [*group, NEUTRAL_TERM] for group in identity_terms for term in group
    }
    affected_terms = {
        f"{word}$"[:end]
        for word in [*substitutes, NEUTRAL_TERM]
        for end in range(len(word) + 2)
    }
    vocabulary = [term for term in vocabulary if term in affected_terms]
    mentions = array_literal(list(substitutes), "string")
    substitute_map = F.map_from_arrays(
        mentions,
        array_literal(
            [",".join(candidates) for candidates in substitutes.values()], "string"
        ),
    )
    before, after = F.col("before"), F.col("after")
    counterfactual_words = F.array_append(
        F.array_remove("words", F.col("mention")), F.col("replacement")
    )

    def compute_feature_delta(term: Column) -> Column:
        return F.struct(
            term.alias("term"),
            (
                _log_term_frequency(before, term) - _log_term_frequency(after, term)
            ).alias("by"),
        )

    return (
        sample.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
        .select(extract_normalized_words("sentence").alias("words"))
        .withColumn(
            "mention",
            F.explode(
                F.array_distinct(F.filter("words", lambda w: w.isin(list(substitutes))))
            ),
        )
        .withColumn(
            "options",
            F.array_remove(
                F.split(substitute_map[F.col("mention")], ","), F.col("mention")
            ),
        )
        .withColumn(
            "before", _extract_terms(F.col("words"), lambda term: term.isin(vocabulary))
        )
        .withColumn("replacement", F.explode("options"))
        .withColumn(
            "after",
            _extract_terms(counterfactual_words, lambda term: term.isin(vocabulary)),
        )
        .withColumn(
            "changes",
            F.filter(
                F.transform(F.array_union(before, after), compute_feature_delta),
                lambda delta: delta.by != 0,
            ),
        )
        .withColumn("first", F.explode_outer("changes"))
        .withColumn("second", F.explode_outer("changes"))
        .filter("second IS NOT NULL")
        .groupBy("first.term", "second.term")
        .agg(F.expr("sum(first.by * second.by / size(options))"))
    )


def _fit_logistic_regression(
    design_matrix: _SparseMatrix,
    targets: np.ndarray,
    penalty: _SparseMatrix,
    n_features: int,
) -> np.ndarray:
    """Minimise the logistic loss plus w'Pw / 2, where P is the ``penalty`` matrix."""
    transposed = _SparseMatrix(
        design_matrix.columns, design_matrix.rows, design_matrix.values
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix.times(weights, len(targets))
        penalty_gradient = penalty.times(weights, n_features)
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + (
            weights * penalty_gradient
        ).sum() / 2
        return (
            loss,
            transposed.times(np.exp(-np.logaddexp(0, -logits)) - targets, n_features)
            + penalty_gradient,
        )

    return minimise(compute_loss_and_gradient, n_features, MAX_STEPS)


def _extract_terms(words: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the distinct words and their stems, filtered by ``predicate``. A stem appears once per word that has it."""

    def extract_stems(distinct_words: Column, length: int) -> Column:
        return F.transform(
            distinct_words,
            lambda word: F.when(F.length(word) >= length, word.substr(1, length)),
        )

    def expand_to_terms(distinct_words: Column) -> Column:
        whole_words = F.transform(
            distinct_words, lambda word: F.concat(word, F.lit("$"))
        )
        return F.concat(
            whole_words,
            *(extract_stems(distinct_words, length) for length in STEM_LENGTHS),
        )

    return F.filter(let(F.array_distinct(words), expand_to_terms), predicate)


def _log_term_frequency(terms: Column, term: Column) -> Column:
    return F.log2(1 + F.size(terms) - F.size(F.array_remove(terms, term)))


def _length_feature(words: Column) -> Column:
    """Return the log-scaled word count, so long texts can need more evidence without biasing very short ones as toxic."""
    return F.log1p(F.size(words) / TYPICAL_WORDS)
