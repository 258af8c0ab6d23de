"""Queries that run each corpus operator with its default settings on a directory of ``NAME.parquet`` tables.

``documents``   ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``      ``doc_id``, and ``toxic`` as 0 or 1, for a subset of the documents
``benchmark``   ``item_id``, ``text``
``pages``       ``page_id``, ``url``, ``html``
``embeddings``  ``vec_id``, ``embedding``, and a ``label`` from 0 to 9

Large outputs, such as texts and token ids, are returned as digests so that two runs are cheap to compare. Files
are written to a scratch directory; call the operator directly to keep them. Where DuckDB can compute a result, or
its model-independent part, the query is followed by a constant with the reference SQL, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.alignment import TokenizerPair, build_lexicon, score_alignments
from ratecast.llm.columns import text_or_empty, split_words
from ratecast.llm.decontamination import find_benchmark_overlap
from ratecast.llm.language_model import train_and_score
from ratecast.llm.negatives import mine_hard_negatives
from ratecast.llm.packing import split_into_pieces, pack_pieces
from ratecast.llm.pieces import SentencePieceModel
from ratecast.llm.quality import BASE_STATISTICS, score_quality
from ratecast.llm.secrets import BASE_RULES, scan_secrets
from ratecast.llm.simhash import find_near_duplicate_groups
from ratecast.llm.substrings import remove_repeated_passages
from ratecast.llm.subwords import SubwordTokenizer
from ratecast.llm.token_counts import longest_prefix_length, with_prefix_counts
from ratecast.llm.token_files import read_token_files, write_token_files
from ratecast.llm.tokenizing import Vocabulary
from ratecast.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from ratecast.llm.warc import read_warc, write_warc
from ratecast.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SUBWORD_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(folds=5, fold=0)
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ``doc_id`` among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces and return each piece's position in a packed 2,048-token training sequence."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"), Vocabulary(spark, WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` ``spans``, with counts and a digest for the base rules."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), create_scratch_dir(spark, "ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    counts = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, format_spans("findings").alias("spans")
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
           lambda value: length(value) >= 12)) AS n_assign,
       len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda value: length(value) >= 18)) AS n_access,
       len(list_filter(regexp_extract_all(text, '[0-9a-f]+'), lambda value: length(value) >= 16)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    output_dir = create_scratch_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    score = train_default_toxicity_model(spark, data_dir).score(text_or_empty())
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", _is_held_out(folds=5, fold=0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier check."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance", "standard"
    )


_WORDS_SQL = r"""
SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

TEXT_STATISTICS_SQL = rf"""
WITH texts AS MATERIALIZED ({_WORDS_SQL}),
repeats AS (
    SELECT row_no, start FROM texts, unnest(range(1, len(words) - 1)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY row_no, words[start:start + 2]) > 1
),
covered AS (SELECT row_no, count(DISTINCT start + step) AS n FROM repeats, range(3) AS steps(step) GROUP BY row_no),
lined AS (
    SELECT *, list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_no)
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, read them back and return each document's offset and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary(spark, BYTE_TOKENIZER),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and return a count and digest of the matched items."""
    overlap = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("bigint")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    item_cols = [n_items.alias("n_items"), digest.alias("items_sha256")]
    return overlap.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


_PLAIN_WORDS_SQL = r"""
regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item, width, words[start:start + width - 1] AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start) WHERE width > 0
),
phrases AS (
    SELECT row_no, start, width, words[start:start + width - 1] AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows), unnest(range(1, len(words) - width + 2)) AS starts(start)
),
hits AS (
    SELECT row_no, count(DISTINCT start + step) AS n_covered, list_sort(list_distinct(list(item))) AS found
    FROM phrases JOIN windows USING (width, phrase), unnest(range(width)) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35 words or more, and return a digest of the other words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGES_SQL = f"""
WITH texts AS MATERIALIZED ({_WORDS_SQL}),
numbered AS MATERIALIZED (
    SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM numbered QUALIFY place + 34 <= n
),
repeats AS (SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT row_no, place + step AS place FROM repeats, range(35) AS steps(step)),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM numbered ANTI JOIN removed USING (row_no, place) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models, holding out 1 of 7 folds."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = SubwordTokenizer(spark, SUBWORD_RANKS)
    _, scores = train_and_score(documents, tokenizer, _is_held_out(folds=7, fold=2))
    return scores


UNIGRAM_SCORES_SQL = rf"""
WITH texts AS MATERIALIZED ({_WORDS_SQL}),
tokens AS (
    SELECT row_no, doc_id, (crc32(doc_id::VARCHAR) % 7 = 2) IS TRUE AS held_out,
           translate(unnest(words || ['']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, held_out, n
"""


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding and each of its five positives, return the five negatives scoring just below it."""
    return mine_default_hard_negatives(read_table(spark, data_dir, "embeddings"))


def mine_default_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Run the :func:`hard_negatives` query on any DataFrame of embeddings."""
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor, vectors other WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
"""


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how typical its links are in the corpus."""

    def hash_groups(aligned: DataFrame) -> DataFrame:
        digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
        return aligned.withColumn("groups_sha256", digest).drop("groups")

    documents = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair(spark, BYTE_TOKENIZER, SENTENCEPIECE_MODEL)
    return score_alignments(
        documents, build_lexicon(documents, tokenizers), ["groups"], hash_groups
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 4,096 tokens, and how many characters fit."""
    counts = with_prefix_counts(
        read_table(spark, data_dir, "documents"),
        SentencePieceModel(spark, SENTENCEPIECE_MODEL),
    )
    return counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_length(F.col("prefix_counts"), CONTEXT_TOKENS)
        .cast("bigint")
        .alias("fitting_chars"),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to ``fold``. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
