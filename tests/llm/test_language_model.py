import math
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import attention, language_model
from ratecast.llm.attention import Optimizer, AttentionNetwork
from ratecast.llm.queries import SUBWORD_RANKS, language_model_scores
from ratecast.llm.subwords import SubwordTokenizer
from tests.large import counting_shuffles
from tests.llm import brute_force, samples
from tests.stops import fail_first_task_attempt

SMALL_NETWORK = AttentionNetwork(n_ids=7, width=4, n_classes=6, window=5, stride=3)


@pytest.fixture(scope="module")
def subwords(spark):
    return SubwordTokenizer(spark, SUBWORD_RANKS)


def make_random_state(scale=2):
    return scale * SMALL_NETWORK.first_state(np.arange(1, 8), seed=3).astype(np.float64)


def log_probabilities(*texts):
    return SMALL_NETWORK.log_probabilities(
        make_random_state(), np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )


def compute_reference_joint_probs(network, state, tokens):
    """Return the joint probability of each token with each class, given the token's context window."""

    def softmax(logits):
        return np.exp(logits - np.logaddexp.reduce(logits))

    weights = network.parts(state.astype(np.float64))
    joint_probs = []
    emissions = (1 - attention.EVEN_SHARE) * weights.usage / weights.usage.sum(axis=0)
    for position, token in enumerate(tokens):
        context_size = network.window - network.stride + 1 + position % network.stride
        context = weights.embed[
            ([network.n_ids - 1] * context_size + tokens[:position])[-context_size:][
                ::-1
            ]
        ]
        attention_output = (
            softmax(
                context @ (context[0] @ weights.query)
                + weights.by_distance[:context_size]
            )
            @ context
        )
        class_probs = softmax(
            context[0] @ weights.direct
            + attention_output @ weights.value
            + weights.bias
        )
        joint_probs.append(
            class_probs * (emissions[token] + attention.EVEN_SHARE / network.n_ids)
        )
    return np.array(joint_probs)


@pytest.mark.parametrize("scale", [2, 40])
def test_batched_window_scores_match_reference_with_large_logits(scale):
    tokens = [3, 1, 4, 1, 5, 2, 0, 0, 3, 5, 6]
    state = make_random_state(scale)
    actual = SMALL_NETWORK.log_probabilities(
        state, np.array(tokens), np.array([0, len(tokens)])
    )
    np.testing.assert_allclose(
        actual,
        np.log(compute_reference_joint_probs(SMALL_NETWORK, state, tokens).sum(axis=1)),
    )


@pytest.mark.parametrize(("scale", "far_away"), [(2, -1), (8, -1), (8, -120)])
def test_float32_scores_are_stable_under_exp_overflow_and_underflow(scale, far_away):
    tokens = np.random.default_rng(0).integers(0, 7, 300)
    state = make_random_state(scale).astype(np.float32)
    SMALL_NETWORK.parts(state).by_distance[-1] = far_away
    actual = SMALL_NETWORK.log_probabilities(state, tokens, np.array([0, len(tokens)]))
    np.testing.assert_allclose(
        actual,
        np.log(
            compute_reference_joint_probs(SMALL_NETWORK, state, tokens.tolist()).sum(
                axis=1
            )
        ),
        atol=1e-4,
    )


def test_next_token_distribution_is_normalized_and_causal():
    context = [3, 1, 4, 1, 5, 2, 6]
    log_probs = np.array([log_probabilities([*context, token]) for token in range(7)])
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1)
    np.testing.assert_allclose(
        log_probs[:, :-1], np.tile(log_probabilities(context), (7, 1))
    )


def test_windows_overlap_without_crossing_document_boundaries():
    tokens = [3, 1, 4, 1, 5, 2, 6, 0]
    other_tokens = [2, 2, 0]
    baseline = log_probabilities(tokens)
    np.testing.assert_allclose(
        log_probabilities(other_tokens, tokens, [0])[3:-1], baseline
    )
    # Position 6 is the first one scored by its window, whose context starts at position 3.
    assert log_probabilities([3, 1, 4, 6, 5, 2, 6, 0])[6] != pytest.approx(
        baseline[6], abs=1e-12
    )
    assert log_probabilities([3, 1, 6, 1, 5, 2, 6, 0])[6] == pytest.approx(
        baseline[6], abs=1e-12
    )


def test_gradient_matches_finite_differences_and_usage_matches_posteriors():
    network = replace(SMALL_NETWORK, stride=5)
    state = make_random_state()
    tokens = [3, 1, 4, 1, 5, 2, 6]
    inputs = (np.array(tokens), np.array([0, 7]))
    weights = network.parts(state)
    tables = attention.build_lookup_tables(
        weights, np.arange(7), weights.usage.sum(axis=0)
    )
    actual = network.gradient(tables, *network.windows(*inputs, stride=5, start=6))

    def log_likelihood(delta):
        return network.log_probabilities(state + delta, *inputs).sum()

    numeric_grad = network.parts(
        np.array(
            [
                (log_likelihood(step) - log_likelihood(-step)) / 2e-6
                for step in 1e-6 * np.eye(len(state))
            ]
        )
    )
    np.testing.assert_allclose(actual.dense, numeric_grad.dense, atol=1e-6)
    np.testing.assert_allclose(actual.embed, numeric_grad.embed, atol=1e-6)
    joint_probs = compute_reference_joint_probs(network, state, tokens)
    np.testing.assert_allclose(
        actual.usage,
        np.eye(7)[tokens].T @ (joint_probs / joint_probs.sum(axis=1, keepdims=True)),
    )


def test_attention_learns_dependency_beyond_previous_token():
    network = AttentionNetwork(n_ids=50_000)
    rng = np.random.default_rng(1)
    # Each text repeats one of four tokens, with token 1 between the repeats.
    tokens = np.where(np.arange(32) % 2, 1, 9_000 * rng.integers(2, 6, (20_000, 1)))
    inputs = tokens.ravel(), np.arange(0, tokens.size + 1, 32)
    state = network.first_state(
        np.bincount(inputs[0], minlength=network.n_ids) + 1, seed=1
    )
    optimizer = Optimizer(network, state)
    windows = network.windows(*inputs, network.window, start=network.n_ids - 1)
    for batch in zip(*(np.array_split(part, 600) for part in windows)):
        optimizer.step(
            *batch,
            language_model.FIRST_RATE,
            language_model.FORGETTING / language_model.HEAD_START_TOKENS,
        )
    repeat_log_probs = network.log_probabilities(state, *inputs).reshape(tokens.shape)[
        :, 2::2
    ]
    assert np.exp(repeat_log_probs.mean()) > 0.8


def test_training_is_invariant_to_partitioning_and_task_retries(
    spark, subwords, monkeypatch
):
    monkeypatch.setattr(language_model, "FIRST_ROUND_WORDS", 10_000)
    monkeypatch.setattr(language_model, "SINGLE_LANE_TOKENS", 2_000)
    texts = [(doc_id, samples.generate_text(doc_id, 200)) for doc_id in range(150)]
    input_dfs = [
        samples.create_documents_df(spark, texts, 1),
        samples.create_documents_df(spark, texts[::-1], 32),
    ]
    input_dfs.append(
        fail_first_task_attempt(samples.create_documents_df(spark, texts, 4))
    )
    runs = [
        language_model.train_and_score(df, subwords, F.col("doc_id") < 3)
        for df in input_dfs
    ]

    model = runs[0][0]
    ids_per_doc = [
        brute_force.subword_ids(SUBWORD_RANKS, text) for _, text in texts[:3]
    ]
    expected = [
        np.log10(
            compute_reference_joint_probs(model.network, model.state, ids).sum(axis=1)
        ).sum()
        for ids in ids_per_doc
    ]
    for run_model, scores_df in runs:
        np.testing.assert_allclose(run_model.state, model.state, rtol=1e-4, atol=1e-6)
        assert [
            row.score for row in sorted(scores_df.filter("held_out").collect())
        ] == pytest.approx(expected, rel=1e-5)


def test_network_outperforms_unigram_baseline_on_held_out_text(spark, given_dir):
    scores_df = language_model_scores(spark, str(Path(given_dir).with_name("sf0.1")))
    network_score, unigram_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert network_score > unigram_score


def test_held_out_text_scores_higher_in_learned_order_than_shuffled(spark, subwords):
    def generate_sentences(seed):
        rng = random.Random(seed)
        word_classes = [
            "the a one",
            "red old small",
            "cat dog bird",
            "runs sleeps sings",
        ]
        return [
            rng.choice(word_class.split())
            for _ in range(500)
            for word_class in word_classes
        ]

    texts = [(doc_id, " ".join(generate_sentences(doc_id))) for doc_id in range(400)]
    texts += [
        (-1, " ".join(generate_sentences("new"))),
        (-2, " ".join(random.Random(1).sample(generate_sentences("new"), 2000))),
    ]
    texts += [(-3, "zebra " * 2000)]
    documents_df = samples.create_documents_df(spark, texts, 5)
    model, scores_df = language_model.train_and_score(
        documents_df, subwords, F.col("doc_id") < 0
    )
    mean_scores = dict(
        scores_df.filter("held_out")
        .selectExpr("doc_id", "score / n_subwords")
        .collect()
    )
    assert (
        mean_scores[-1] > math.log10(1 / 6)
        and mean_scores[-2] < math.log10(1 / 12)
        and mean_scores[-3] < -4
    )

    assert (
        model.n_learned
        == scores_df.filter("NOT held_out").agg(F.sum("n_subwords")).first()[0]
    )
    score_col = model.log10_probability(subwords.encode(F.col("text")))
    assert documents_df.filter("doc_id = -1").select(score_col).first()[
        0
    ] == pytest.approx(2001 * mean_scores[-1])


@pytest.mark.parametrize("held_out", ["doc_id = 9", "true"])
def test_edge_case_rows_are_scored_without_truncation(
    odd_documents, subwords, held_out
):
    rows = language_model.train_and_score(odd_documents, subwords, F.expr(held_out))[
        1
    ].collect()
    expected = [
        (doc_id, len(brute_force.subword_ids(SUBWORD_RANKS, text)))
        for doc_id, text in samples.make_edge_case_texts()
    ]
    assert samples.to_sorted_tuples(
        (row.doc_id, row.n_subwords) for row in rows
    ) == samples.to_sorted_tuples(expected)
    assert all(-8 * row.n_subwords < row.score < 0 for row in rows)
    assert np.ptp([row.score for row in rows if row.n_subwords == 1]) < 1e-5


@pytest.mark.parametrize("max_broadcast_words", [0, 100, 10_000])
def test_word_counts_are_exact_for_any_broadcast_limit(
    odd_documents, subwords, as_if_large, max_broadcast_words
):
    args = odd_documents, subwords, F.col("doc_id").isin(6, 9)
    _, scores_df = language_model.train_and_score(
        *args, max_broadcast_words=max_broadcast_words
    )
    doc_ids, texts = zip(*samples.make_edge_case_texts())
    training_texts = [
        text for doc_id, text in samples.make_edge_case_texts() if doc_id not in (6, 9)
    ]
    reference_scores = brute_force.unigram_scores(texts, training_texts)
    expected = [
        (doc_id, doc_id in (6, 9), *row[:3], round(row[3], 5))
        for doc_id, row in zip(doc_ids, reference_scores)
    ]
    actual = [(*row[:5], round(row.base_score, 5)) for row in scores_df.collect()]
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(expected)


@pytest.mark.parametrize("max_broadcast_words", [0, 100_000])
def test_words_are_counted_and_tokenized_across_arrow_batches(
    odd_documents, subwords, configure, max_broadcast_words
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    args = odd_documents, subwords, F.col("doc_id") == 9
    _, scores_df = language_model.train_and_score(
        *args, max_broadcast_words=max_broadcast_words
    )
    doc_ids, texts = zip(*samples.make_edge_case_texts())
    reference_scores = brute_force.unigram_scores(
        texts, [text for doc_id, text in samples.make_edge_case_texts() if doc_id != 9]
    )
    lengths = [len(brute_force.subword_ids(SUBWORD_RANKS, text)) for text in texts]
    expected = [
        (doc_id, *row[:3], round(row[3], 5), n)
        for doc_id, row, n in zip(doc_ids, reference_scores, lengths)
    ]
    actual = [
        (row.doc_id, *row[2:5], round(row.base_score, 5), row.n_subwords)
        for row in scores_df.collect()
    ]
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(expected)


def test_reads_input_once_and_avoids_word_level_shuffle(spark, subwords):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts = [
        (doc_id, " ".join(f"{5000 * doc_id + n:b}" for n in range(5000)))
        for doc_id in range(10)
    ]
    documents_df = samples.create_documents_df(spark, texts)
    with counting_shuffles(spark) as shuffle_metrics:
        args = (
            documents_df.mapInArrow(count_rows, documents_df.schema),
            subwords,
            F.col("doc_id") == 0,
        )
        scores = language_model.train_and_score(*args, max_broadcast_words=0)[
            1
        ].collect()
    assert sorted(row.n_known for row in scores) == [1] + [5001] * 9
    assert rows_read.value == 10 and shuffle_metrics.rows < 5000


def test_subword_ids_match_per_word_tokenization(odd_documents, subwords):
    for text, ids in odd_documents.select(
        "text", subwords.encode(F.col("text"))
    ).collect():
        assert np.frombuffer(ids, "<u2").tolist() == brute_force.subword_ids(
            SUBWORD_RANKS, text
        )
