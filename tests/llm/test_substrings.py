import random

import pytest

from ratecast.llm import substrings
from ratecast.operators.joins import HotKeys
from ratecast.scratch import materialize
from tests.llm import brute_force, samples


def assert_matches_brute_force(documents_df, texts, width):
    rows = substrings.remove_repeated_passages(documents_df, width).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_words - row.n_removed,
            brute_force.words(row.text),
        )
        for row in rows
    ]
    retained_words = brute_force.remove_duplicate_spans(
        [text for _, text in texts], width
    )
    expected = [
        (doc_id, len(brute_force.words(text)), len(words), words)
        for (doc_id, text), words in zip(texts, retained_words)
    ]
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(expected)


def generate_overlapping_texts(width):
    """Generate texts from slices of each other, so their n-gram graph paths merge, branch, cycle and end mid-path."""
    rng = random.Random(width)
    texts = [samples.generate_text(width, 6 * width).split()]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(
                [
                    rng.choice(texts),
                    samples.generate_text(rng.random(), 3 * width, 4000).split(),
                ]
            )
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(1, 2 * width)] * rng.choice(
                [1, 1, 1, 1, 3]
            )
        texts.append(words)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_edge_case_rows_match_brute_force_without_broadcast(odd_documents, as_if_large):
    assert_matches_brute_force(odd_documents, samples.make_edge_case_texts(), 35)


@pytest.mark.parametrize("width", [2, 5, 35])
def test_overlapping_passages_match_brute_force(spark, width):
    texts = generate_overlapping_texts(width)
    assert_matches_brute_force(samples.create_documents_df(spark, texts), texts, width)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    # A multiplier of 1 reduces the hash to a sum, so all permutations of the same words collide.
    monkeypatch.setattr(substrings, "_MULTIPLIER", 1)
    texts = [
        (1, "x x x a b x x x"),
        (2, "x x x b a x x x"),
        (3, "x x x x x a b x"),
        (4, "x x x x x b a x"),
    ]
    assert (
        substrings.find_repeated_spans(
            samples.create_documents_df(spark, texts), 8
        ).collect()
        == []
    )


def test_shared_passage_is_removed_as_one_span_preserving_whitespace(spark):
    passage = samples.generate_text("passage", 200, 4000)
    documents_df = samples.create_documents_df(
        spark, [(1, f" one\ttwo {passage}\n\nthree  four\n"), (2, f"five {passage}")]
    )
    assert sorted(substrings.find_repeated_spans(documents_df).collect()) == [
        (1, 2, 202),
        (2, 1, 201),
    ]
    deduplicated_df = substrings.remove_repeated_passages(documents_df).select(
        "doc_id", "text"
    )
    assert dict(deduplicated_df.collect()) == {1: " one\ttwo three  four\n", 2: "five "}


def test_all_nodes_of_frequent_passage_are_salted(
    spark, configure, as_if_large, monkeypatch
):
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    configure("spark.sql.shuffle.partitions", "24")
    original_salted, salted_dfs = HotKeys.salted, {}

    def salt_and_capture(hot_keys, rows, key):
        salted_dfs[key] = materialize(original_salted(hot_keys, rows, key))
        return salted_dfs[key]

    monkeypatch.setattr(HotKeys, "salted", salt_and_capture)
    passage = samples.generate_text("passage", 45, 4000)
    texts = [
        (doc_id, f"a{doc_id} {passage if doc_id % 3 == 0 else ''} z{doc_id}")
        for doc_id in range(900)
    ]
    assert_matches_brute_force(samples.create_documents_df(spark, texts), texts, 35)

    node_stats = (
        salted_dfs["node"]
        .groupBy("node", "_salt")
        .count()
        .toPandas()
        .groupby("node")["count"]
        .agg(["sum", "max"])
    )
    hot_nodes = node_stats[node_stats["sum"] == 300]
    assert len(hot_nodes) == 45 - 33 and hot_nodes["max"].max() < 300 / 4
