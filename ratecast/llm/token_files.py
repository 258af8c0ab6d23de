"""Store a corpus as flat files of token ids that a training job can memory-map.

Documents are range-partitioned by ``doc_id``. Each partition writes a shard of three headerless little-endian arrays::

    shard-000007.tokens    token ids: uint16 if the vocabulary fits, otherwise uint32
    shard-000007.offsets   uint64: each document's start offset in the shard, followed by the total token count
    shard-000007.docs      int64: the ``doc_id`` of each document

The Parquet table ``manifest`` is written last, so it serves as the success marker. It records each shard's ``base``,
the total token count of all earlier shards. Adding ``base`` to a shard offset gives the global offset in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratecast.files import SharedPath
from ratecast.llm.batches import to_binary_array, chunks, iter_bounded_slices
from ratecast.llm.columns import document_key, text_or_empty
from ratecast.llm.storage import create_output_dir, create_file, open_file, read_array
from ratecast.llm.tokenizing import CHUNK_BYTES, END_ID, Vocabulary
from ratecast.operators.ranking import with_exclusive_cumsum
from ratecast.scratch import materialize

TOKENS_PER_BATCH = 1 << 20

# ``n_unnamed`` counts the documents with a null ``doc_id``, which sort first.
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "n_documents": pa.int64(),
        "n_unnamed": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int = END_ID
) -> DataFrame:
    """Tokenize the documents, write them to a new folder in ascending ``doc_id`` order, and return the manifest.

    ``end_id`` is appended to every document, so a null or empty text encodes to just that id. Null ``doc_id`` values
    sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Empty input produces a
    manifest with no shards. Texts are never truncated, and extra columns are ignored.
    """
    spark = documents.sparkSession
    id_type = vocabulary.narrowest_type(end_id)
    write_partition = partial(
        _write_shard, create_output_dir(spark, folder), vocabulary, end_id
    )
    # The last two keys let range partitioning split a heavily skewed doc_id across partitions.
    sort_keys = ["doc_id", "text_hash", "source_partition"]
    texts = documents.select(
        F.inline(F.array(document_key())),
        F.spark_partition_id(),
        F.make_valid_utf8(text_or_empty()),
    )
    sorted_texts = (
        texts.toDF(*sort_keys, "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(
        sorted_texts.select("doc_id", "text").mapInArrow(
            write_partition, from_arrow_schema(_SHARD_SCHEMA)
        )
    )

    manifest = with_exclusive_cumsum(
        shards, [F.col("shard")], F.col("n_tokens")
    ).withColumnRenamed("total_before", "base")
    manifest.withColumn("id_type", F.lit(id_type)).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global offset), ``n_tokens``, ``ids`` (little-endian uint32)."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartitionById(max(manifest.count(), 1), "shard")
    read_partition = partial(_read_shards, SharedPath(spark, folder).uri())
    return shards.mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


def shard_name(shard: int) -> str:
    """Return the base name of a shard's three files, without the extension."""
    return f"shard-{shard:06d}"


def _write_shard(
    folder_uri: str,
    vocabulary: Vocabulary,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = shard_name(shard)
    n_documents = 0
    n_null_ids = 0
    n_tokens = 0
    with (
        create_file(folder_uri, f"{name}.tokens") as tokens_file,
        create_file(folder_uri, f"{name}.offsets") as offsets_file,
        create_file(folder_uri, f"{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chunks(chain([first_batch], batches), "text", CHUNK_BYTES):
            ids, batch_offsets = vocabulary.encode_chunk(batch["text"], end_id)
            tokens_file.write(ids.astype(vocabulary.narrowest_type(end_id)))
            offsets_file.write((n_tokens + batch_offsets[1:]).astype("<u8"))
            docs_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(ids)
    yield pa.record_batch(
        [[shard], [n_documents], [n_null_ids], [n_tokens]], schema=_SHARD_SCHEMA
    )


def _read_shards(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri = f"{folder_uri}/{shard_name(shard['shard'])}"
        with (
            open_file(f"{uri}.tokens") as tokens_file,
            open_file(f"{uri}.offsets") as offsets_file,
            open_file(f"{uri}.docs") as docs_file,
        ):
            offsets = read_array(offsets_file, "<i8", 0, shard["n_documents"] + 1)
            for doc_slice in iter_bounded_slices(offsets, TOKENS_PER_BATCH):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                ids = read_array(
                    tokens_file, shard["id_type"], bounds[0], bounds[-1]
                ).astype("<u4")
                null_mask = (
                    np.arange(doc_slice.start, doc_slice.stop) < shard["n_unnamed"]
                )
                doc_ids = pa.array(
                    read_array(docs_file, "<i8", doc_slice.start, doc_slice.stop),
                    mask=null_mask,
                )
                columns = [
                    doc_ids,
                    shard["base"] + bounds[:-1],
                    np.diff(bounds),
                    to_binary_array(ids, bounds - bounds[0]),
                ]
                yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
