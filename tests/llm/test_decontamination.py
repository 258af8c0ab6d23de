import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import decontamination
from ratecast.llm.benchmark import BenchmarkBlock
from ratecast.llm.fm_index import FMIndex
from ratecast.scratch import create_small_df
from tests.llm import brute_force, samples

QUESTION = samples.generate_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "Été, no!"),
    (None, "two words"),
    (3, "la la"),
    (4, None),
    (5, " ?! "),
    (6, "words that no document has"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return samples.with_clashing_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4)),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_exactly_the_matching_positions(symbols, phrase, sample_rate):
    symbols = [*symbols, 4, 0]
    index = FMIndex(np.array(symbols), sample_rate)
    [first], [count] = index.search(
        np.array(phrase), np.array([len(phrase)]), np.array([len(phrase)])
    )
    starts = [
        start
        for start, ngram in enumerate(brute_force.windows(symbols, len(phrase)))
        if list(ngram) == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == starts


@pytest.mark.parametrize("broadcast_limit, shard_bytes", [(10 << 20, 1 << 20), (0, 75)])
def test_overlap_matches_brute_force_on_edge_cases(
    spark, monkeypatch, broadcast_limit, shard_bytes
):
    monkeypatch.setattr("ratecast.llm.benchmark.MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr("ratecast.llm.benchmark.BLOCK_BYTES", shard_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    question_words = QUESTION.split()
    injected_texts = [
        f"{samples.generate_text(1, 50)} {QUESTION.title().replace(' ', ', ')} end",
        " ".join(question_words[:12]),
        " ".join(question_words[12:24]),
        " ".join(question_words[:13] + ["gap"] + question_words[-14:]),
        " ".join(question_words[:13] + ["filler"] * 247),
        " ".join(question_words[:13] + ["filler"] * 248),
        "Été no",
    ]
    texts = samples.make_edge_case_texts() + list(enumerate(injected_texts, 20))
    documents = samples.with_clashing_columns(samples.create_documents_df(spark, texts))
    overlap_df = decontamination.find_benchmark_overlap(documents, benchmark(spark))

    overlaps = [
        (doc_id, *brute_force.benchmark_overlap(text, BENCHMARK_ITEMS))
        for doc_id, text in texts
    ]
    expected = [
        (doc_id, n, len(hits), ids, 0 < 20 * len(hits) >= n)
        for doc_id, n, hits, ids in overlaps
    ]
    rows = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert samples.to_sorted_tuples(rows) == samples.to_sorted_tuples(expected)
    assert {row.doc_id for row in rows if row.contaminated} == {-3, 5, 20, 23, 24, 26}

    clean_df = decontamination.drop_contaminated(documents, benchmark(spark))
    assert clean_df.dtypes == documents.dtypes and clean_df.count() == len(texts) - 6


def test_removes_merged_spans_from_original_text(spark):
    texts = [
        (1, f"😀 é: {QUESTION}; then TWO-words, la la la. Done"),
        (2, None),
        (3, "clean"),
    ]
    documents = samples.create_documents_df(spark, texts, 1)
    clean_df = decontamination.remove_benchmark_passages(
        documents, benchmark(spark), marker="_"
    )
    assert dict(clean_df.select("doc_id", "text").collect()) == {
        1: "😀 é: _; then _. Done",
        2: None,
        3: "clean",
    }


def test_empty_benchmark_drops_no_documents(spark, odd_documents):
    assert decontamination.drop_contaminated(
        odd_documents, benchmark(spark, [])
    ).count() == len(samples.make_edge_case_texts())


def run_search_shard(texts, items, width):
    block = BenchmarkBlock.of(
        pa.record_batch(
            {
                "item_id": [item_id for item_id, _ in items],
                "text": [t for _, t in items],
            }
        ),
        width,
    )
    return decontamination._search_shard(pa.array(texts), iter([block])).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    *[st.lists(st.text("ab c", max_size=30), min_size=1, max_size=5)] * 2,
    st.integers(1, 5),
)
def test_suffix_index_has_no_false_negatives(texts, item_texts, width):
    items = [(str(index), text) for index, text in enumerate(item_texts)]
    for text, actual in zip(texts, run_search_shard(texts, items, width), strict=True):
        n_words, hits, item_ids = brute_force.benchmark_overlap(text, items, width)
        assert (actual["n_words"], actual["n_hit"], sorted(actual["item_ids"])) == (
            n_words,
            len(hits),
            item_ids,
        )


def test_shard_search_prunes_most_ngrams_of_large_benchmark(monkeypatch):
    original_search, n_searched = FMIndex.search, []
    monkeypatch.setattr(
        FMIndex,
        "search",
        lambda *args: n_searched.append(len(args[2])) or original_search(*args),
    )
    items = [(str(index), samples.generate_text(index, 112)) for index in range(1000)]
    [actual] = run_search_shard(
        [f"{samples.generate_text('other', 5000)} {items[7][1]}"], items, 13
    )
    assert (actual["n_hit"], actual["item_ids"]) == (112, ["7"])
    assert 100 <= sum(n_searched) < 200
