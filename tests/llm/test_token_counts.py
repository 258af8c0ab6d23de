import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratecast.errors import RatecastError
from ratecast.llm import pieces, token_counts
from ratecast.llm.queries import SENTENCEPIECE_MODEL
from ratecast.scratch import materialize
from tests.large import get_executed_plan
from tests.llm import brute_force, samples

SNIPPETS = [
    *" \t\r\n.;=-a1▁é梦😀\x00",
    "  ",
    " " * 17,
    "the",
    "ing",
    "tion",
    " inter",
    "ss",
    "<s>",
    "<0x41>",
    "ъе",
]
TEXTS = [
    None,
    "",
    " ",
    "information",
    "😀" * 70,
    " " * 100,
    "a" * 31,
    "b" * 32,
    samples.generate_text(1, 90),
    "x ▁ y\r\n" * 9,
]


def encode(text):
    return brute_force.piece_model(SENTENCEPIECE_MODEL).encode(text or "")


def plain_counts(text):
    return [len(encode((text or "")[:length])) for length in range(len(text or "") + 1)]


def brute_force_truncate(text, budget):
    return (
        text
        and text[
            : max(length for length, n in enumerate(plain_counts(text)) if n <= budget)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return pieces.SentencePieceModel(spark, SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def counted(spark, model):
    return materialize(
        token_counts.with_prefix_counts(
            samples.create_documents_df(spark, enumerate(TEXTS)), model
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_and_ids_match_tokenizer(model, texts):
    assert model.encoder().prefix_counts(pa.array(texts))[0].tolist() == sum(
        map(plain_counts, texts), []
    )
    assert all(model.ids([f" {text}"]) == [encode(text)] for text in texts if text)


def test_encodes_concatenated_vocabulary_when_cache_overflows(model, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_MEMO_BYTES", 10_000)
    decoded_tokens = [token.decode(errors="replace") for token in model.token_bytes()]
    for start in range(40):
        text = "".join(decoded_tokens[start::40])
        assert model.ids([f" {text}"]) == [encode(text)]
        assert model.encoder().prefix_counts(pa.array([text]))[0][-1] == len(
            encode(text)
        )


def test_counts_all_tokens_in_edge_case_rows_and_preserves_columns(
    odd_documents, model
):
    actual = (
        token_counts.with_prefix_counts(odd_documents, model)
        .drop("prefix_counts")
        .collect()
    )
    expected = [(*row, len(encode(row.text))) for row in odd_documents.collect()]
    assert samples.to_sorted_tuples(actual) == samples.to_sorted_tuples(expected)


def test_handles_very_long_words_and_invalid_utf8(spark, model):
    texts = ["ab" * 50_000, " " * 50_000, "caf\N{REPLACEMENT CHARACTER}"]
    documents_df = spark.sql(
        "SELECT explode(array(repeat('ab', 50000), space(50000), string(X'636166E9'))) AS text"
    )
    actual = (
        token_counts.with_prefix_counts(documents_df, model)
        .select("n_tokens")
        .collect()
    )
    assert [n for (n,) in actual] == [len(encode(text)) for text in texts]


def test_stored_counts_support_any_prefix_length(counted):
    lengths_col = F.sequence(F.lit(-1), F.coalesce(F.length("text"), F.lit(0)) + 1)
    counts_col = F.transform(
        lengths_col,
        lambda length: token_counts.count_prefix_tokens(F.col("prefix_counts"), length),
    )
    for text, actual in counted.select("text", counts_col).collect():
        assert actual == [0, *plain_counts(text), len(encode(text))]


@pytest.mark.parametrize("budget", [0, 1, 7, 100, 10_000])
def test_truncation_keeps_longest_prefix_within_budget_without_python_udf(
    counted, budget
):
    truncated_df = token_counts.truncate_to_budget(counted, budget)
    expected = [
        (
            prefix := brute_force_truncate(text, budget),
            len(encode(prefix)),
            prefix != text,
        )
        for text in TEXTS
    ]
    assert (
        truncated_df.orderBy("doc_id").select("text", "n_tokens", "truncated").collect()
        == expected
    )
    assert "Python" not in get_executed_plan(truncated_df)


def test_truncation_handles_non_monotonic_prefix_counts(spark, model):
    assert plain_counts("information age")[9:13] == [3, 3, 1, 2]
    counts_df = token_counts.with_prefix_counts(
        samples.create_documents_df(spark, [(1, "information age")]), model
    )
    assert (
        token_counts.truncate_to_budget(counts_df, F.col("doc_id")).first().text
        == "information"
    )


def test_budget_report_aggregates_totals_without_reading_text_column(counted):
    report_df = token_counts.build_budget_report(counted, [50, 3, 50])
    expected = []
    for budget in (3, 50):
        counts, prefixes = [len(encode(text)) for text in TEXTS], [
            brute_force_truncate(text, budget) or "" for text in TEXTS
        ]
        totals = (
            sum(counts),
            sum(len(encode(text)) for text in prefixes),
            sum(map(len, prefixes)),
        )
        expected.append(
            (budget, len(TEXTS), sum(count > budget for count in counts), *totals)
        )
    assert sorted(report_df.collect()) == expected
    assert (
        "text"
        not in get_executed_plan(report_df).partition("ReadSchema")[2].splitlines()[0]
    )


@pytest.mark.parametrize("total", [0, 150, 555, 10_000])
def test_finds_largest_budget_within_corpus_total(counted, total):
    prefix_counts = [plain_counts(text) for text in TEXTS]
    budgets = range(max(counts[-1] for counts in prefix_counts) + 1)
    retained_tokens = [
        sum([n for n in counts if n <= budget][-1] for counts in prefix_counts)
        for budget in budgets
    ]
    assert token_counts.find_max_budget(counted, total) == max(
        budget for budget in budgets if retained_tokens[budget] <= total
    )


def test_find_max_budget_returns_zero_for_empty_input_and_rejects_negative_total(
    counted,
):
    assert token_counts.find_max_budget(counted.limit(0), 100) == 0
    with pytest.raises(ValueError, match="total"):
        token_counts.find_max_budget(counted, -1)


def test_rejects_model_with_incompatible_encoding(spark, monkeypatch):
    monkeypatch.setattr(
        pieces.SentencePieceProcessor,
        "encode",
        lambda model, texts, **_: [[0] for _ in texts],
    )
    with pytest.raises(RatecastError, match="byte-pair"):
        pieces.SentencePieceModel(spark, SENTENCEPIECE_MODEL)
