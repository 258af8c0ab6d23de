from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecast.llm import alignment
from ratecast.llm.alignment import Alignment, TokenBatch
from ratecast.llm.queries import BYTE_TOKENIZER, SENTENCEPIECE_MODEL
from tests.llm import brute_force, samples

TEXTS = [
    *samples.make_edge_case_texts(),
    (20, "a mark ▁ that B reads as a space"),
    (21, " "),
    (22, "梦😀 <s></s>\n\n  x"),
]


def brute_force_alignment(text):
    return brute_force.compute_alignment(BYTE_TOKENIZER, SENTENCEPIECE_MODEL, text)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return alignment.TokenizerPair(spark, BYTE_TOKENIZER, SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def documents(spark):
    return samples.with_clashing_columns(samples.create_documents_df(spark, TEXTS))


@pytest.fixture(scope="module")
def lexicon(documents, tokenizers):
    return alignment.build_lexicon(
        documents.filter("doc_id IS DISTINCT FROM 22"), tokenizers
    )


def test_groups_and_links_match_hand_computed_values():
    # The first text is tokenized as ab|cd|e vs. a|bc|d|e, the second is empty, and the third is fg vs. f|g.
    a = TokenBatch(
        np.array([1, 2, 3, 4]), np.array([2, 2, 1, 2]), np.array([0, 3, 3, 4])
    )
    b = TokenBatch(
        np.array([5, 6, 7, 8, 9, 0]),
        np.array([1, 2, 1, 1, 1, 1]),
        np.array([0, 4, 4, 6]),
    )
    id_strings = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(10)
            for delimiter in (",", "|", ";", "")
        ]
    )
    aligned = Alignment(a, b, id_strings)
    actual = pa.table(
        aligned.counts() | {"groups": aligned.groups(), "links": aligned.links()}
    ).to_pydict()
    assert actual["groups"] == ["1,2|5,6,7;3|8", "", "4|9,0"]
    assert (actual["n_groups"], actual["n_links"]) == ([2, 0, 1], [5, 0, 2])
    assert [(link["a"], link["b"]) for link in actual["links"][0]] == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 3),
    ]


def test_alignment_matches_brute_force_on_edge_cases(documents, tokenizers):
    rows = alignment.align_tokens(documents, tokenizers).collect()
    actual = [(*row[:-1], [tuple(link) for link in row.links]) for row in rows]
    aligned = [(doc_id, *brute_force_alignment(text)) for doc_id, text in TEXTS]
    expected = [
        (doc_id, len(a), len(b), groups.count("|"), len(links), a, b, groups, links)
        for doc_id, a, b, groups, links in aligned
    ]
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(expected)
    assert {row.doc_id for row in rows if not row.n_links} == {None, 1, 2, 20}


def test_handles_partition_with_no_tokens(spark, tokenizers):
    documents = spark.sql(
        "SELECT posexplode(array(NULL, '', '▁', string(X'FF'))) AS (doc_id, text)"
    )
    lexicon = alignment.build_lexicon(documents, tokenizers)
    rows = alignment.score_alignments(
        documents, lexicon, tuple(alignment.DETAIL_TYPES)
    ).collect()
    assert sorted(rows) == [
        (doc_id, 0, 0, 0, 0, [], [], "", [], 0, 0) for doc_id in range(4)
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 40, 100_000])
def test_scores_are_exact_for_any_broadcast_threshold(
    documents, lexicon, as_if_large, max_broadcast_rows
):
    scored_df = alignment.score_alignments(
        documents, lexicon, max_broadcast_rows=max_broadcast_rows
    )
    aligned = [brute_force_alignment(text) for _, text in TEXTS]
    expected = [
        (doc_id, *scores)
        for (doc_id, _), scores in zip(
            TEXTS, brute_force.compute_link_scores(aligned, aligned[:-1])
        )
    ]
    actual = scored_df.select("doc_id", "n_best", "count_sum").collect()
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(expected)


def test_tied_pairs_are_all_marked_best(spark, tokenizers):
    # Tokenizer B splits numbers into digits and A does not, so B's "1" token is linked to each whole number.
    counts = alignment.build_lexicon(
        samples.create_documents_df(spark, [(1, "12 13 14"), (2, "12 13")]), tokenizers
    ).links
    rows = counts.filter(
        counts.b_id == brute_force.piece_model(SENTENCEPIECE_MODEL).piece_to_id("1")
    ).collect()
    actual = {
        brute_force.tokenizer(BYTE_TOKENIZER).decode([row.a_id]): (row.n, row.is_best)
        for row in rows
    }
    assert actual == {" 12": (2, True), " 13": (2, True), " 14": (1, False)}


@pytest.mark.parametrize("source, giver, taker", [("a", 0, 1), ("b", 1, 0)])
def test_projection_weights_values_by_byte_overlap(
    documents, tokenizers, source, giver, taker
):
    projected = alignment.project_token_values(
        F.col("links"), F.col(f"{source}_ids"), source
    )
    rows = (
        alignment.align_tokens(documents, tokenizers)
        .select("a_ids", "b_ids", "links", projected)
        .collect()
    )
    assert len(rows) == len(TEXTS)
    for *ids, links, actual in rows:
        lengths = Counter()
        expected = [0.0] * len(ids[taker])
        for link in links:
            lengths[link[giver]] += link.n_bytes
        for link in links:
            expected[link[taker]] += (
                ids[giver][link[giver]] * link.n_bytes / lengths[link[giver]]
            )
        np.testing.assert_allclose(actual, expected, strict=True)
        assert sum(actual) == pytest.approx(sum(ids[giver]))


def test_projection_handles_invalid_inputs(spark):
    df = spark.sql(
        """SELECT array(named_struct('a', 0, 'b', 0, 'n_bytes', 1), named_struct('a', 0, 'b', 1, 'n_bytes', 3)) links,
                  explode(array(NULL, array(), array(1, 2), array(8), array(NULL))) numbers"""
    )
    projected = alignment.project_token_values(F.col("links"), F.col("numbers"))
    *actual, null_element_result = [
        values for (values,) in df.select(projected).collect()
    ]
    assert actual == [None, None, None, [2, 6]] and np.isnan(
        null_element_result
    ).tolist() == [True, True]
    assert df.filter("size(numbers) = 2").select(projected).collect() == [(None,)]
    with pytest.raises(ValueError, match="side"):
        alignment.project_token_values(F.col("links"), F.col("numbers"), "c")


def test_rejects_unknown_detail(documents, tokenizers):
    with pytest.raises(ValueError, match="details"):
        alignment.align_tokens(documents, tokenizers, ["pairs"])
