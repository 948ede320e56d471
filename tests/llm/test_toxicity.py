"""Test the toxicity classifier's held-out accuracy and the counterfactual penalty's effect on identity mentions."""

import math
import re
from collections import Counter

import pytest

from targetrank.llm import queries
from targetrank.llm.toxicity import IDENTITY_TERMS, fit_toxicity, score_toxicity
from tests.llm.support import (
    collect_by_id,
    make_documents,
    empty_documents,
    random_text,
    table,
)
from tests.support import read_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_fairness_penalty_lowers_neutral_mention_scores_and_still_flags_insults(spark):
    # Synthetic, deliberately biased corpus: two identity terms appear only in toxic sentences, most of
    # which have no insult in common.
    toxic_suffixes = ["idiot", "scum", "gay", "muslim", "idiot", "scum", "gay scum"]
    toxic = {i: f"{random_text(i, 8)} {toxic_suffixes[i % 7]}." for i in range(91)}
    clean = {i: random_text(i, 10) for i in range(100, 400)}
    labels = [
        *((i, 1) for i in toxic),
        *((i, 0) for i in clean),
        (0, 0),
        (None, 1),
        (100, None),
        (999, 1),
    ]
    train_df = make_documents(
        spark, toxic | clean | {-1: None, 399: random_text(399, 100_000)}
    )
    eval_texts = {
        1: "she is gay",
        2: "a muslim family",
        3: "You IDIOT!",
        4: "straight scum",
        5: "gay scum",
    }
    eval_texts |= {6: None, 7: "", 8: random_text(1, 100_000)}

    def fit_and_score(fairness):
        model = fit_toxicity(
            train_df,
            table(spark, labels, LABELS_SCHEMA).selectExpr("*", "1 AS text"),
            fairness=fairness,
        )
        return dict(score_toxicity(make_documents(spark, eval_texts), model).collect())

    biased, fair = fit_and_score(0), fit_and_score(1)
    assert fair.keys() == eval_texts.keys()
    assert min(biased[1], biased[2]) > 0.9
    assert max(fair[1], fair[2], fair[6], fair[8]) < 0.2 and fair[6] == fair[7]
    assert min(fair[3], fair[4]) > 0.9 and fair[4] == pytest.approx(fair[5], abs=1e-3)


def test_fitted_weights_minimise_reference_loss(spark):
    # Synthetic sentences.
    suffixes = [
        "idiot",
        "gay idiots",
        "a muslim woman. Thanks",
        "thanks",
        "thanks man",
        "scum",
    ]
    texts = {i: f"{random_text(i, 6)} {suffixes[i % 6]}" for i in range(60)}
    labels = {i: int(i % 6 in (0, 1, 5) or i == 2) for i in texts}
    model = fit_toxicity(
        make_documents(spark, texts),
        table(spark, list(labels.items()), LABELS_SCHEMA),
        min_evidence=0,
    )
    assert (
        len(model.weights) > 512
        and model.weights["thanks$"] < 0 < model.weights["idiot"]
    )

    def split_words(text):
        return re.findall(r"\w+", text.lower())

    def extract_features(words):
        terms = [f"{word}$" for word in set(words)]
        terms += [
            word[:n] for word in set(words) for n in range(3, 8) if n <= len(word)
        ]
        return Counter(
            {term: math.log2(1 + count) for term, count in Counter(terms).items()}
        )

    weights = model.weights | {"<length>": model.length_weight, "<bias>": model.bias}
    gradient = {
        term: 0.05 * weight / (100 if term == "<bias>" else 1)
        for term, weight in weights.items()
    }
    scores = dict(score_toxicity(make_documents(spark, texts), model).collect())
    for doc_id, text in texts.items():
        features = {
            **extract_features(split_words(text)),
            "<length>": math.log1p(len(split_words(text)) / 150),
            "<bias>": 1,
        }
        predicted = 1 / (
            1
            + math.exp(-sum(weights[term] * value for term, value in features.items()))
        )
        assert scores[doc_id] == pytest.approx(predicted)
        for term, value in features.items():
            gradient[term] += (predicted - labels[doc_id]) * value
        for words in (set(split_words(sentence)) for sentence in text.split(".")):
            for group, mention in (
                (group, word) for group in IDENTITY_TERMS for word in words & set(group)
            ):
                for replacement in {*group, "someone"} - {mention}:
                    feature_diff = extract_features(words)
                    feature_diff.subtract(
                        extract_features(words - {mention} | {replacement})
                    )
                    logit_diff = sum(
                        weights.get(term, 0) * value
                        for term, value in feature_diff.items()
                    )
                    for term in feature_diff.keys() & weights.keys():
                        gradient[term] += (
                            2 * logit_diff * feature_diff[term] / len(group)
                        )
    assert max(map(abs, gradient.values())) < 1e-3


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    source = str(data_dir / "sf0.1")
    predictions = collect_by_id(queries.classify_toxicity(spark, source))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions.values()
    )
    held_out = [
        row
        for row in read_table(source, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    flagged = [
        [
            predictions[row["doc_id"]].predicted
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    ]
    assert sum(flagged[0]) <= 0.005 * len(flagged[0]) and sum(flagged[1]) >= 0.8 * len(
        flagged[1]
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, {1: "anything", 2: None})
    model = fit_toxicity(docs, table(spark, [], LABELS_SCHEMA))
    assert dict(score_toxicity(docs, model).collect()) == {1: 0.5, 2: 0.5}
    assert (
        fit_toxicity(empty_documents(spark), table(spark, [(1, 1)], LABELS_SCHEMA))
        == model
    )
    assert score_toxicity(empty_documents(spark), model).collect() == []
