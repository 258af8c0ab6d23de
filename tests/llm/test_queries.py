"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import re
import shutil
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratecast import scratch
from ratecast.llm import queries
from ratecast.sources.outputs import Table
from tests.comparison import assert_same_rows
from tests.llm import brute_force, samples
from tests.stops import list_commit_files, find_rewritten_tables, stopped_at

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
STATED_IN_SQL = {
    queries.secret_findings: queries.SECRET_COUNTS_SQL,
    queries.warc_round_trip: queries.WARC_RECORDS_SQL,
    queries.quality_verdicts: queries.TEXT_STATISTICS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.hard_negatives: queries.HARD_NEGATIVES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.simhash_groups,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.token_file_round_trip,
    queries.tokenizer_alignment,
    queries.token_counts,
)


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def read_texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in table(data_dir, "documents").sort_by("doc_id").to_pylist()
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def empty_corpus(given_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            table(given_dir, name).slice(0, 0), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_query_matches_reference_sql(spark, given_dir, query):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in TABLES:
            connection.from_arrow(table(given_dir, name)).create(name)
        expected = pa.table(connection.sql(STATED_IN_SQL[query]))
    assert_same_rows(
        query(spark, given_dir).select(expected.column_names), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    "query", [*STATED_IN_SQL, *QUERIES_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert (
        result_df.columns[0] in ("doc_id", "page_id", "anchor_id")
        and result_df.collect() == []
    )


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, given_dir):
    actual = {
        row.doc_id: row.fingerprint
        for row in queries.simhash_groups(spark, given_dir).collect()
    }
    assert actual == {
        doc_id: f"{brute_force.simhash(text):016x}"
        for doc_id, text in read_texts_by_id(given_dir).items()
    }


def test_token_file_round_trip_matches_token_id_checksums(spark, given_dir):
    ids = [
        brute_force.token_ids(queries.BYTE_TOKENIZER, text)
        for text in read_texts_by_id(given_dir).values()
    ]
    expected = zip(
        read_texts_by_id(given_dir),
        np.cumsum([0, *map(len, ids)]),
        map(len, ids),
        map(checksum, ids),
    )
    assert sorted(queries.token_file_round_trip(spark, given_dir).collect()) == list(
        expected
    )


def test_packed_chunks_match_reference_and_are_contiguous(spark, given_dir):
    rows = queries.packed_pieces(spark, given_dir).collect()
    expected = []
    for doc_id, text in read_texts_by_id(given_dir).items():
        ids = brute_force.token_ids(queries.WORD_TOKENIZER, text)
        chunks = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, index, 2048 * index, len(chunk), checksum(chunk))
            for index, chunk in enumerate(chunks)
        ]
    assert (
        sorted(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in rows
        )
        == expected
    )
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= 2048


def test_secret_spans_and_digests_match_brute_force(spark, given_dir):
    data_dir = str(Path(given_dir).with_name("sf0.01"))
    rows = queries.secret_findings(spark, data_dir).collect()
    texts = read_texts_by_id(data_dir)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_secret_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign:", "access:", "hex:"))
        ] == expected_spans
    assert len(rows) == len(texts) and any(row.spans for row in rows)


def test_tokenizer_alignment_reports_counts_and_digests(spark, given_dir):
    texts = read_texts_by_id(given_dir)
    alignments = [
        brute_force.compute_alignment(
            queries.BYTE_TOKENIZER, queries.SENTENCEPIECE_MODEL, text
        )
        for text in texts.values()
    ]
    expected = [
        (
            doc_id,
            len(a),
            len(b),
            groups.count("|"),
            len(links),
            *scores,
            groups and sha256(groups.encode()).hexdigest(),
        )
        for doc_id, (a, b, groups, links), scores in zip(
            texts, alignments, brute_force.compute_link_scores(alignments, alignments)
        )
    ]
    result_df = queries.tokenizer_alignment(spark, given_dir)
    assert result_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert sorted(result_df.collect()) == expected


def test_token_counts_match_tokenizer(spark, given_dir):
    encode = brute_force.piece_model(queries.SENTENCEPIECE_MODEL).encode
    texts = read_texts_by_id(given_dir)
    rows = sorted(queries.token_counts(spark, given_dir).collect())
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        assert row[:4] == (
            doc_id,
            len(text.encode()),
            len(encode(text)),
            len(encode(text)) > 4096,
        )
        assert len(encode(text[: row.fitting_chars])) == min(row.n_tokens, 4096)
    assert any(row.over_limit for row in rows)


def test_held_out_toxic_labels_are_predicted(spark, given_dir):
    data_dir = str(Path(given_dir).with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    test_set = scores[scores.held_out].merge(table(data_dir, "labels").to_pandas())
    assert (
        test_set.predicted[test_set.toxic == 1].mean() > 0.9
        and test_set.predicted[test_set.toxic == 0].mean() < 0.01
    )


def test_each_pipeline_stage_takes_effect_with_edge_case_rows(spark, given_dir):
    given_dir = str(Path(given_dir).with_name("sf0.01"))
    sample_texts = read_texts_by_id(given_dir)
    toxic_ids = [
        row["doc_id"] for row in table(given_dir, "labels").to_pylist() if row["toxic"]
    ]
    question = table(given_dir, "benchmark")["text"][0].as_py()
    clean_text = samples.generate_text("clean", 2000)
    injected_texts = {
        100: next(
            sample_texts[doc_id]
            for doc_id in toxic_ids
            if zlib.crc32(b"%d" % doc_id) % 5
        ),
        101: clean_text,
        102: clean_text + " again",
        103: f"{samples.generate_text(103, 30)} {question}",
        # Fake credential for testing redaction.
        104: f"{samples.generate_text(104, 30)} password=madeupmadeup end",
    }
    documents_df = samples.with_clashing_columns(
        samples.create_documents_df(
            spark, samples.make_edge_case_texts() + list(injected_texts.items())
        )
    )
    expected_dtypes = documents_df.dtypes
    dropped_ids = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        documents_df = scratch.materialize(stage(spark, documents_df, given_dir))
        assert documents_df.dtypes == expected_dtypes
        dropped_ids.append(
            injected_texts.keys() - {row.doc_id for row in documents_df.collect()}
        )
    assert dropped_ids == [{100}, {100, 102}, {100, 102, 103}, {100, 102, 103}]

    retained_rows = documents_df.collect()
    assert [row.text for row in retained_rows if row.doc_id == 104] == [
        re.sub(r"password=\w+", "[REDACTED]", injected_texts[104])
    ]
    assert sorted(
        row.doc_id for row in retained_rows if row.doc_id in (1, 2, 3, 8, 9)
    ) == [1, 8, 9, 9]
    first_chunks = [
        (row.doc_id, row.ids_crc32)
        for row in pack(spark, documents_df, given_dir).collect()
        if row.piece == 0
    ]
    expected = [
        (
            row.doc_id,
            checksum(brute_force.token_ids(queries.WORD_TOKENIZER, row.text)[:2048]),
        )
        for row in retained_rows
    ]
    assert samples.to_sorted_tuples(first_chunks) == samples.to_sorted_tuples(expected)


def test_pipeline_retains_most_documents_and_packs_efficiently(spark, given_dir):
    chunks = corpus_pipeline.run(spark, given_dir).toPandas()
    assert 0.6 < chunks.doc_id.nunique() / len(read_texts_by_id(given_dir)) < 0.95
    assert chunks.sequence_id.nunique() <= chunks.length.sum() / 2048 + 2


def test_pipeline_resumes_after_interruption_and_scans_incrementally(
    spark, empty_corpus, tmp_path
):
    data_dir = shutil.copytree(empty_corpus, tmp_path / "data")
    work_dir = tmp_path / "work"

    def run_pipeline(n_documents):
        if len(table(data_dir, "documents")) != n_documents:
            texts = [samples.generate_text(doc_id, 80) for doc_id in range(n_documents)]
            pq.write_table(
                pa.table({"doc_id": range(n_documents), "text": texts}),
                data_dir / "documents.parquet",
            )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(data_dir), str(work_dir)
            ).collect()
        )

    with stopped_at("best_fit_packing"):
        run_pipeline(5)
    commits_before = list_commit_files(work_dir)
    assert run_pipeline(5) == list(range(5)) and find_rewritten_tables(
        commits_before, work_dir
    ) == {"best_fit_packing"}

    assert run_pipeline(7) == list(range(7))
    # The ledger has one row per document scan, so a rescan would increase the count.
    assert Table(spark, f"{work_dir}/ledger").read().count() == 7
