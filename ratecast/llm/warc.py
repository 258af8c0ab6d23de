"""Read and write web pages as WARC 1.1 archives, compressed with Zstandard and a shared dictionary (``.warc.zst``).

Each record is a separate frame, which allows random access by offset. Individual pages compress poorly, so a
dictionary is trained on the records to capture their common headers and markup. It is stored in a skippable
frame at the start of every archive, making each archive self-contained.

Records are built and parsed with column expressions. The Python workers only compress and decompress.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratecast.errors import IntegrityError
from ratecast.files import SharedPath, list_files
from ratecast.llm.batches import CHUNK_BYTES, chunks, lengths_to_offsets
from ratecast.llm.columns import bounded_sample, text_or_empty
from ratecast.llm.storage import create_output_dir, create_file, open_file
from ratecast.operators.joins import HotKeys, attach, materialize_lookup

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 << 10
DICTIONARY_RECORDS = 2000
MAX_SAMPLE_BYTES = 16 << 10

# Defined by the format specs: the dictionary frame's magic number and the revisit record's profile URI.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER_FORMAT = "<II"
_CRLF = "\r\n"
_BLANK_LINE = 2 * _CRLF.encode()
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length: *(\d+)\r?$", re.IGNORECASE | re.MULTILINE
)
# Keep reads small: the unconsumed part of the buffer is copied once for every frame that ends in it.
_READ_BYTES = 1 << 15
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {"warc_header": pa.string(), "http_header": pa.string(), "payload": pa.binary()}
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = COMPRESSION_LEVEL,
    dictionary_records: int = DICTIONARY_RECORDS,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` as a record in a new folder, one archive per partition.

    Returns the ``index`` table, which is written last: each record's ``page_id``, ``archive``, ``offset`` and
    ``length``. The dictionary is trained on prefixes of at most ``dictionary_records`` records, and is omitted
    if there are too few to train on. Empty input produces no archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is a
    ``response``, and the others are ``revisit`` records that refer to it. Null ids sort lowest, and rows that tie
    for the largest id are all responses. Null html is treated as empty, a null url becomes ``about:blank``, and
    line breaks in a url are percent-encoded. Pages are never truncated, and extra columns are ignored.
    """
    spark = pages.sparkSession
    folder_uri = create_output_dir(spark, folder)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.replace(
            F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    sample = bounded_sample(pages, dictionary_records, "dictionary", "page_id", "url")
    dictionary = _train_dictionary(
        _build_records(
            sample.withColumn("refers_to", F.lit(None).cast("bigint")), warc_date
        ),
        level,
    )

    records = _build_records(
        _with_revisit_references(pages, min_revisit_bytes), warc_date
    )
    write_partition = partial(_write_archive, folder_uri, dictionary, level)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.zst`` files under a folder, one row per record. Each archive is streamed by a single task.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page that holds a revisit's payload),
    ``payload`` (null for a revisit), and ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full
    payload. The last two are computed from the stored payload, or read from the headers for a revisit.

    An archive truncated mid-record raises an error. If the folder has an ``index``, so does an archive that is
    missing, unlisted or the wrong size, which also detects incomplete writes.
    """
    files = list_files(spark, folder, name_pattern="*.warc.zst")
    if SharedPath(spark, f"{folder}/index").exists():
        _validate_against_index(files, f"{folder}/index")
    uris = files.select(F.col("_metadata.file_path").alias("uri"))
    records = uris.repartition(max(files.count(), 1)).mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )

    def parse_header(column_name: str) -> Column:
        return F.str_to_map(F.col(column_name), F.lit(_CRLF), F.lit(": "))

    warc_fields = F.col("warc")
    payload = F.col("payload")
    has_payload = warc_fields["WARC-Type"] != "revisit"
    declared_bytes = parse_header("http_header")["Content-Length"].cast("bigint")
    declared_digest = F.substring_index(warc_fields["WARC-Payload-Digest"], ":", -1)
    return records.withColumn("warc", parse_header("warc_header")).select(
        warc_fields["Page-ID"].cast("bigint").alias("page_id"),
        warc_fields["WARC-Target-URI"].alias("url"),
        warc_fields["WARC-Type"].alias("record_type"),
        warc_fields["Refers-To-Page-ID"].cast("bigint").alias("refers_to"),
        F.when(has_payload, payload).alias("payload"),
        F.when(has_payload, F.octet_length(payload))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(has_payload, F.sha1(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def _validate_against_index(files: DataFrame, index_dir: str) -> None:
    """Check file names and sizes against the index, without opening any archive."""
    index = files.sparkSession.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        index_dir
    )
    expected_sizes = index.groupBy("archive").agg(
        F.max(F.col("offset") + F.col("length")).alias("listed")
    )
    actual_sizes = files.select(
        F.col("_metadata.file_name").alias("archive"), F.col("length").alias("found")
    )
    if (
        mismatch := expected_sizes.join(actual_sizes, "archive", "full")
        .where(~F.col("listed").eqNullSafe(F.col("found")))
        .first()
    ):
        raise IntegrityError(
            f"{mismatch.archive} has {mismatch.found or 0} bytes, but {index_dir} lists {mismatch.listed or 0}"
        )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Groups by digest rather than by payload, and joins back only the duplicate digests."""
    hashed = pages.withColumn("content", F.sha2("payload", 256))
    digest_counts = hashed.groupBy("content").agg(
        F.count("*").alias("n"), F.max("page_id").alias("original")
    )
    duplicates = materialize_lookup(digest_counts.where(F.col("n") > 1), "content")
    joined = attach(
        hashed,
        duplicates.drop("n"),
        hot=HotKeys(hashed).use_counts(duplicates, pages.count()),
    )
    is_revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col(
        "page_id"
    ).eqNullSafe(F.col("original"))
    return joined.select(
        *pages.columns, F.when(is_revisit, F.col("original")).alias("refers_to")
    )


def _build_records(pages: DataFrame, warc_date: str) -> DataFrame:
    """Return ``page_id`` and the serialized ``record``. A revisit keeps the HTTP header but omits the payload."""
    is_revisit = F.isnotnull("refers_to")
    digest = F.col("digest")

    def build_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF)).cast(
            "binary"
        )

    def build_record_id(id_column: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"),
            text_or_empty(id_column),
            F.lit(":"),
            digest,
            F.lit(">"),
        )

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat(
        build_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("refers_to")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    record = F.concat(
        build_header("WARC/1.1", warc_fields), F.col("block"), F.lit(_BLANK_LINE)
    )
    return pages.withColumns({"digest": F.sha1("payload"), "block": block}).select(
        "page_id", record.alias("record")
    )


def _train_dictionary(sample: DataFrame, level: int) -> bytes:
    prefixes = sample.select(F.substring("record", 1, MAX_SAMPLE_BYTES))
    records = sorted(bytes(record) for (record,) in prefixes.collect())
    try:
        # Fixing the segment and d-mer sizes skips a parameter search that would retrain many times.
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary_kwargs(dictionary: bytes) -> dict[str, zstandard.ZstdCompressionDict]:
    return (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )


def _write_archive(
    folder_uri: str, dictionary: bytes, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunked_batches = chunks(batches, "record")
    if (first_batch := next(chunked_batches, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    compressor = zstandard.ZstdCompressor(
        level, write_checksum=True, **_dictionary_kwargs(dictionary)
    )
    with create_file(folder_uri, name) as archive:
        if dictionary:
            archive.write(
                struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
                + dictionary
            )
        for batch in chain([first_batch], chunked_batches):
            frames = list(map(compressor.compress, batch["record"].to_pylist()))
            lengths = list(map(len, frames))
            offsets = archive.tell() + lengths_to_offsets(lengths)[:-1]
            archive.write(b"".join(frames))
            yield pa.record_batch(
                [batch["page_id"], [name] * len(batch), offsets, lengths],
                schema=_INDEX_SCHEMA,
            )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        for header, block in _read_records(uri):
            http_header, _, payload = block.partition(_BLANK_LINE)
            buffered_rows.append(
                {"warc_header": header, "http_header": http_header, "payload": payload}
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)


def _read_records(uri: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and content block. A record may span frames, but records never share a frame."""
    frames = _read_frames(uri)
    for record in frames:
        while _BLANK_LINE not in record and (frame := next(frames, None)) is not None:
            record += frame
        header, _, body = record.partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        content_length = int(length_match[1]) if length_match else 0
        while (
            len(body) < content_length + len(_BLANK_LINE)
            and (frame := next(frames, None)) is not None
        ):
            body += frame
        if body[content_length:] != _BLANK_LINE:
            raise IntegrityError(
                f"{uri} has a record that is cut off or not as long as it declares"
            )
        yield header, body[:content_length]


def _read_frames(uri: str) -> Iterator[bytes]:
    """Yield each non-empty frame, decompressed. A multi-frame reader would mistake a truncated frame for EOF."""
    with open_file(uri) as archive:
        frame_header, dictionary = (
            archive.read(struct.calcsize(_FRAME_HEADER_FORMAT)),
            b"",
        )
        if len(frame_header) < struct.calcsize(_FRAME_HEADER_FORMAT):
            raise IntegrityError(f"{uri} is cut off in its first frame")
        magic, size = struct.unpack(_FRAME_HEADER_FORMAT, frame_header)
        if magic != DICTIONARY_MAGIC:
            archive.seek(0)
        elif len(dictionary := archive.read(size)) < size:
            raise IntegrityError(f"{uri} is cut off in its dictionary")

        decompressor = zstandard.ZstdDecompressor(**_dictionary_kwargs(dictionary))
        stream, buffer = pa.BufferedInputStream(archive, CHUNK_BYTES), b""
        while buffer := buffer or stream.read(_READ_BYTES):
            frame_decoder = decompressor.decompressobj()
            parts = [frame_decoder.decompress(buffer)]
            while not frame_decoder.eof:
                if not (buffer := stream.read(_READ_BYTES)):
                    raise IntegrityError(f"{uri} is cut off within a frame")
                parts.append(frame_decoder.decompress(buffer))
            buffer = frame_decoder.unused_data
            if content := b"".join(parts):
                yield content
