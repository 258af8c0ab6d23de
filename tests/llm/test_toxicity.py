"""Tests for the toxicity classifier. The "toxic" terms are synthetic nonsense words."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import toxicity
from ratecast.scratch import create_small_df
from tests.llm import brute_force, samples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_document_text(doc_id, suffixes=("", "s", "ish")):
    rng = random.Random(doc_id)
    words = samples.generate_text(doc_id, rng.randint(20, 300)).split(" ")
    for _ in range(3 * is_toxic(doc_id)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Grubnix", "zögplatt"]) + rng.choice(suffixes) + "!",
        )
    return " ".join(words)


def is_toxic(doc_id):
    return int(doc_id % 6 == 0)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        (doc_id, generate_document_text(doc_id)) for doc_id in range(100, 400)
    ] + samples.make_edge_case_texts()
    return samples.with_clashing_columns(samples.create_documents_df(spark, texts))


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (4, None), (102, 0), (103, 0), (999, 1)]
    return create_small_df(
        spark,
        [(doc_id, is_toxic(doc_id)) for doc_id in range(100, 400)] + edge_case_labels,
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return toxicity.train_toxicity_model(corpus, labels)


def test_model_generalizes_to_unseen_word_forms(spark, model):
    unseen_df = samples.create_documents_df(
        spark,
        [
            (doc_id, generate_document_text(doc_id, ["ed", "ery"]))
            for doc_id in range(500, 620)
        ],
    )
    retained_ids = {
        row.doc_id for row in toxicity.drop_toxic(unseen_df, model).collect()
    }
    assert retained_ids == {
        doc_id for doc_id in range(500, 620) if not is_toxic(doc_id)
    }


def plain_ngrams(text):
    """Count character n-grams per hash bucket, skipping those with an interior word boundary."""
    normalized = re.sub(r"[^a-z0-9\x80-\U0010ffff]", " ", f" {(text or '').lower()} ")
    counts = Counter()
    for ngram in (
        window
        for length in range(3, 7)
        for window in brute_force.windows(normalized, length)
    ):
        if " " not in ngram[1:-1]:
            counts[
                reduce(
                    lambda acc, char: (acc + ord(char)) * 0x9E3779B97F4A7C15 % 2**64,
                    ngram,
                    0,
                )
                >> 43
            ] += 1
    return counts


def fit_reference_classifier(texts, targets):
    """Fit on the first ``len(targets)`` texts with Newton's method; return buckets, log ratios and scores for all texts."""
    counts = list(map(plain_ngrams, texts))
    n = len(targets)
    buckets = sorted(set().union(*counts[:n]))
    matrix = np.array(
        [[doc_counts[bucket] for bucket in buckets] for doc_counts in counts]
    )
    doc_freqs = [
        (matrix[:n][targets == label] > 0).mean(axis=0) + toxicity.SMOOTHING / n
        for label in (1, 0)
    ]
    log_ratios = np.log(doc_freqs[0] / doc_freqs[1])
    text_lengths = np.array([len(text or "") for text in texts])
    features = (
        log_ratios * np.log2(1 + matrix) / np.sqrt(1 + text_lengths / 2000)[:, None]
    )
    # The optimal weights lie in the span of the training examples, so project onto that subspace.
    design = np.column_stack(
        [features @ np.linalg.qr(features[:n].T).Q, np.ones(len(texts))]
    )
    weights = np.zeros(n + 1)
    penalty = np.diag([1.0] * n + [0.0])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-design @ weights))
        hessian = design[:n].T * (scores * (1 - scores))[:n] @ design[:n] + penalty
        weights -= np.linalg.solve(
            hessian, design[:n].T @ (scores[:n] - targets) + penalty @ weights
        )
    return buckets, log_ratios, scores


def test_scores_match_dense_reference_classifier_using_all_ngrams(spark):
    noise = [
        "".join(random.Random(doc_id).choices("abcdefghijklmnopqrstuvwxyz7é -", k=300))
        for doc_id in range(30)
    ]
    texts = [
        f"{generate_document_text(doc_id)[:400]} {noise[doc_id]}"
        for doc_id in range(30)
    ]
    texts[1:4] = None, "?!", "la " * 300
    targets = np.array([is_toxic(doc_id) for doc_id in range(25)])
    documents = samples.create_documents_df(spark, enumerate(texts))
    labels = create_small_df(spark, enumerate(targets), LABEL_SCHEMA)
    model = toxicity.train_toxicity_model(documents, labels, tolerance=1e-8)

    buckets, log_ratios, expected_scores = fit_reference_classifier(texts, targets)
    assert np.count_nonzero(model.weights) > 20_000
    np.testing.assert_allclose(model.ratios[buckets], log_ratios, atol=1e-6)
    actual = sorted(documents.select("doc_id", model.score(F.col("text"))).collect())
    np.testing.assert_allclose(
        [score for _, score in actual], expected_scores, atol=5e-4
    )


def test_score_equal_to_threshold_is_toxic(spark):
    zero_weight_model = toxicity.ToxicityModel(
        *np.zeros((2, toxicity.N_BUCKETS), np.float32), intercept=0.0
    )
    documents = samples.create_documents_df(spark, [(1, "anything")], 1)
    assert (
        documents.select(zero_weight_model.score(F.col("text"))).first()[0]
        == toxicity.THRESHOLD
    )
    assert [
        toxicity.drop_toxic(documents, zero_weight_model, threshold).count()
        for threshold in (0.5, 0.500001)
    ] == [0, 1]


def test_edge_case_rows_are_scored_on_full_text_only(spark, model, odd_documents):
    assert samples.to_sorted_tuples(
        toxicity.drop_toxic(odd_documents, model).collect()
    ) == samples.to_sorted_tuples(odd_documents.collect())
    long_text = samples.generate_text(1, 100_000)
    documents = samples.create_documents_df(
        spark, enumerate([None, "", long_text, long_text + " grubnix"])
    )
    scores = documents.select("doc_id", model.score(F.col("text"))).collect()
    null_score, empty_score, clean_score, toxic_term_score = [
        score for _, score in sorted(scores)
    ]
    assert (
        null_score == empty_score == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    )
    assert 0 < clean_score < toxic_term_score < 1


def test_training_respects_max_examples(spark, corpus):
    non_toxic_labels = create_small_df(
        spark, [(doc_id, 0) for doc_id in range(100, 400)], LABEL_SCHEMA
    )
    assert toxicity.train_toxicity_model(
        corpus, non_toxic_labels, max_examples=40
    ).intercept == pytest.approx(np.log(0.5 / 41.5))


def test_model_trained_without_labels_scores_below_threshold(spark, odd_documents):
    model = toxicity.train_toxicity_model(
        odd_documents, create_small_df(spark, [], LABEL_SCHEMA)
    )
    scores = odd_documents.select(model.score(F.col("text"))).collect()
    assert [score for (score,) in scores] == pytest.approx(
        [0.25] * len(samples.make_edge_case_texts())
    )
