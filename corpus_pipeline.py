"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve the input schema, including extra columns with any name. Every stage processes texts of any length
without truncation and returns an empty result for empty input.

Stages that pass text to Python workers limit the session's Arrow batch size in bytes, unless the caller has set it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.files import fingerprint
from ratecast.llm.decontamination import drop_contaminated
from ratecast.llm.packing import split_into_pieces, pack_pieces
from ratecast.llm.queries import (
    WORD_TOKENIZER,
    read_table,
    train_default_toxicity_model,
)
from ratecast.llm.secrets import redact_secrets
from ratecast.llm.simhash import drop_near_duplicates
from ratecast.llm.tokenizing import Vocabulary
from ratecast.llm.toxicity import drop_toxic
from ratecast.plans.stages import StageCache
from ratecast.scratch import IterationStateStore, create_scratch_dir
from ratecast.session import set_defaults

# Keep batches small: executors and their Python workers retain their largest batch's buffers across later stages.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1000000"}


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, including ties at 0.5, by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are scored by the intercept alone. Duplicate rows are treated identically.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return drop_toxic(docs, train_default_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Exact duplicate rows collapse to one.

    All texts without words, including nulls, form a single cluster.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Duplicate rows are treated identically.

    Null texts and texts without words are kept.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for the modified texts.

    All rows are kept, including duplicates, and nulls stay null. Texts recorded in ``ledger_dir`` are not rescanned.
    """
    return redact_secrets(docs, ledger_dir or create_scratch_dir(spark, "ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a packed sequence.

    Null and empty texts yield only the EOS token. Duplicate rows are packed separately, and extra columns are dropped.
    """
    set_defaults(spark, _SMALL_ARROW_BATCH_CONF)
    pieces = split_into_pieces(docs, Vocabulary(spark, WORD_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack_sequences),
]
# Input tables, keyed by the first stage that reads them.
_STAGE_INPUT_TABLES = {
    filter_toxicity: ("documents", "labels"),
    decontaminate: ("benchmark",),
}


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    If ``work_dir`` is set, stage outputs and the secret scan ledger are persisted there. Later runs resume from the
    first stage that is incomplete or whose input tables have changed, and scan only previously unscanned texts.
    """
    docs = read_table(spark, sf_dir, "documents")
    if work_dir is None:
        store = IterationStateStore()
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return docs

    cache = StageCache(spark, work_dir, {})
    for name, stage in STAGES:
        for table in _STAGE_INPUT_TABLES.get(stage, ()):
            cache = cache.having(
                **{table: fingerprint(spark, f"{sf_dir}/{table}.parquet")}
            )
        options = {"ledger_dir": f"{work_dir}/ledger"} if stage is redact else {}
        docs = cache.table(name, partial(stage, spark, docs, sf_dir, **options))
    return docs
