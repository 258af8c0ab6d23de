"""Read text lines from zip archives.

Each archive is a row with ``archive_id``, ``file_name`` and ``zip_bytes``, so Spark distributes archives across
tasks. Members are decompressed in blocks: a task holds an archive's compressed bytes, never its full text.
An archive is decompressed by a single task, but its blocks are repartitioned to split and parse lines in parallel.
"""

from __future__ import annotations

import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.files import list_files
from ratecast.operators.joins import attach, get_distinct_keys, build_lookup_from_stored
from ratecast.operators.ranking import with_position, with_exclusive_cumsum
from ratecast.session import get_shuffle_partitions
from ratecast.sources.inputs import Inputs

BLOCK_BYTES = 1 << 20
# Each file counts as at least this many bytes when sizing a batch, which also caps the number of files per batch.
MIN_FILE_BYTES = 1 << 20

# All exceptions that the standard library raises for corrupt, encrypted or unsupported zip data.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BLOCK_SCHEMA = (
    "member string, member_no int, first_line_no bigint, text string, reason string"
)


def unpack(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Return one row per line of the named members, matched by base name in any folder of the archive.

    The result has the input columns except ``zip_bytes``, plus ``member`` (full name), ``member_no`` (index in the
    archive), ``line_no``, ``line_text`` and a null ``reason``. If an archive yields no lines for a name, it gets an
    error row instead, whose ``reason`` is ``no_content``, ``unreadable``, ``missing_member`` or
    ``empty_member``. Every archive therefore appears in the result.
    """
    blocks = _extract_archives(
        archives, partial(_iter_archive_blocks, names=tuple(members))
    )
    blocks = blocks.repartition(
        get_shuffle_partitions(archives.sparkSession),
        "archive_id",
        "member_no",
        "first_line_no",
    )
    lines = blocks.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line_text")
    )
    line_no = (F.col("first_line_no") + F.col("offset")).alias("line_no")
    return lines.select(
        *archives.drop("zip_bytes").columns,
        "member",
        "member_no",
        line_no,
        "line_text",
        "reason",
    )


def find_archive_errors(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Return only the error rows of :func:`unpack` (non-null ``reason``), without decoding any lines."""
    errors = _extract_archives(
        archives, partial(_iter_archive_blocks, names=tuple(members), with_lines=False)
    )
    return errors.drop("member_no", "first_line_no", "text")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``rating_archives`` table if it exists, otherwise read its zip files recursively."""
    inputs = Inputs(spark, folder)
    if inputs.has("rating_archives"):
        return inputs.check("rating_archives").table("rating_archives")
    return next(_iter_zip_file_batches(spark, folder, None, math.inf)).drop(
        "attempt", "stamp"
    )


def iter_pending_batches(
    spark: SparkSession, folder: str, loaded: DataFrame | None, batch_bytes: float
) -> Iterator[DataFrame]:
    """Yield the archives that have not been loaded yet, in batches of whole files totalling about ``batch_bytes``.

    Each batch filters on file path, so its scan skips all other files. Archives get an ``attempt``, starting at 1,
    and a ``stamp``. ``loaded`` holds those two columns, ``archive_id`` and ``file_name`` for archives ingested by
    earlier runs. If it is ``None``, at least one batch is always yielded.

    A zip file whose size or modification time has changed is reloaded with the same id and the next attempt number,
    so a file that was read during its upload is not lost. Table rows are assumed to be immutable.
    """
    inputs = Inputs(spark, folder)
    if not inputs.has("rating_archives"):
        yield from _iter_zip_file_batches(spark, folder, loaded, batch_bytes)
        return
    archives = _with_source_file(
        inputs.check("rating_archives").table("rating_archives")
    )
    pending = (
        archives
        if loaded is None
        else archives.join(loaded.select("archive_id"), "archive_id", "left_anti")
    )
    files = pending.groupBy("origin", "origin_bytes").agg(
        F.min("archive_id").alias("earliest")
    )
    for in_batch, min_archive_id in _split_into_batches(
        files, batch_bytes, at_least_one=loaded is None
    ):
        in_id_range = F.col("archive_id") >= min_archive_id
        batch = archives.where(in_batch & in_id_range).select(
            "archive_id", "file_name", "zip_bytes"
        )
        if loaded is not None:
            batch = attach(
                batch,
                get_distinct_keys(loaded.where(in_id_range), "archive_id"),
                "left_anti",
            )
        yield batch.withColumns({"attempt": F.lit(1), "stamp": F.lit("")})


def _iter_zip_file_batches(
    spark: SparkSession, folder: str, loaded: DataFrame | None, batch_bytes: float
) -> Iterator[DataFrame]:
    """Yield batches of pending zip files. New files get ids in path order, from 1 or after the highest loaded id."""
    modified_at = F.unix_micros(F.col("_metadata.file_modification_time")).alias(
        "earliest"
    )
    files = list_files(spark, folder, name_pattern="*.[zZ][iI][pP]")
    files = _with_source_file(
        files.select(
            F.col("path").alias("file_name"),
            F.col("content").alias("zip_bytes"),
            modified_at,
        )
    )
    listing = files.drop("zip_bytes").withColumn(
        "stamp", F.concat_ws(":", "origin_bytes", "earliest")
    )

    max_id = 0
    null_attempt = F.lit(None).cast(
        "struct<attempt int, archive_id bigint, stamp string>"
    )
    if loaded is None:
        listing = listing.withColumn("last", null_attempt)
    else:
        last_attempts = loaded.groupBy("file_name").agg(
            F.max(F.struct("attempt", "archive_id", "stamp")).alias("last")
        )
        listing = listing.join(last_attempts, "file_name", "left")
        max_id = loaded.agg(F.max("archive_id")).first()[0] or 0
    pending = listing.where(~F.col("stamp").eqNullSafe(F.col("last.stamp")))
    id_columns = {
        "archive_id": F.coalesce("last.archive_id", F.col("position") + max_id + 1),
        "attempt": F.coalesce("last.attempt", F.lit(0)) + 1,
    }
    pending = with_position(
        pending, [F.isnotnull("last"), F.col("file_name")]
    ).withColumns(id_columns)

    for in_batch, min_modified_at in _split_into_batches(
        pending, batch_bytes, at_least_one=loaded is None
    ):
        pending_lookup = build_lookup_from_stored(
            pending.where(in_batch).select("file_name", *id_columns, "stamp"),
            "file_name",
        )
        batch = attach(
            files.where(in_batch & (F.col("earliest") >= min_modified_at)),
            pending_lookup,
            "inner",
        )
        yield batch.select("archive_id", "file_name", "zip_bytes", "attempt", "stamp")


def _with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file path and size. Spark uses filters on the path to prune files from the scan."""
    return df.withColumns(
        {
            "origin": F.col("_metadata.file_path"),
            "origin_bytes": F.col("_metadata.file_size"),
        }
    )


def _split_into_batches(
    files: DataFrame, batch_bytes: float, at_least_one: bool
) -> list[tuple[Column, Column]]:
    """Batch files by size, and return each batch's path range predicate and minimum ``earliest`` value."""
    file_path = F.col("origin")
    effective_bytes = F.greatest("origin_bytes", F.lit(MIN_FILE_BYTES))
    bounds = [F.min(file_path), F.max(file_path), F.min("earliest")]
    batches = files.agg(F.sum(effective_bytes), *bounds).collect()
    total_bytes = batches[0][0] or 0
    if total_bytes > batch_bytes:
        batch_no = F.floor(F.col("total_before") / batch_bytes)
        batches = sorted(
            with_exclusive_cumsum(files, [file_path], effective_bytes)
            .groupBy(batch_no)
            .agg(*bounds)
            .collect()
        )
    return [
        (file_path.between(low, high), F.lit(earliest))
        for _, low, high, earliest in batches
        if total_bytes or at_least_one
    ]


def _extract_archives(
    archives: DataFrame, iter_blocks: Callable[[bytes | None], Iterator[dict]]
) -> DataFrame:
    """Expand each archive into one row per block, keeping all input columns except ``zip_bytes``."""
    schema = StructType(
        [*archives.drop("zip_bytes").schema, *StructType.fromDDL(_BLOCK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_size = [], 0
            for archive in batch.to_pylist():
                for block in iter_blocks(archive.pop("zip_bytes")):
                    buffer.append(archive | block)
                    buffer_size += len(block.get("text", ""))
                    if buffer_size >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return archives.mapInArrow(extract_partition, schema)


def _iter_archive_blocks(
    content: bytes | None, names: Sequence[str], with_lines: bool = True
) -> Iterator[dict]:
    """Yield an archive's error records and, if ``with_lines`` is set, its text blocks."""
    archive = _open_verified_zip(content) if content else None
    if archive is None:
        yield {"reason": "unreadable" if content else "no_content"}
        return
    for name in names:
        entries = [
            (i, entry)
            for i, entry in enumerate(archive.infolist())
            if entry.filename.split("/")[-1] == name
        ]
        if not any(entry.file_size for _, entry in entries):
            yield {
                "member": name,
                "reason": "empty_member" if entries else "missing_member",
            }
        for member_no, entry in entries if with_lines else []:
            line_no = 1
            for text in _iter_text_blocks(archive, entry):
                yield {
                    "member": entry.filename,
                    "member_no": member_no,
                    "first_line_no": line_no,
                    "text": text,
                }
                line_no += text.count("\n") + 1


def _open_verified_zip(content: bytes) -> zipfile.ZipFile | None:
    """Open a zip archive, or return ``None`` if unreadable. All checksums are verified first to avoid partial output."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            with archive.open(entry) as stream:
                while stream.read(BLOCK_BYTES):
                    pass
    except _ARCHIVE_READ_ERRORS:
        return None
    return archive


def _iter_text_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[str]:
    """Yield blocks of LF-separated lines. Blocks end on line boundaries, so no CRLF or UTF-8 sequence is split."""
    with archive.open(entry) as stream:
        while block := stream.read(BLOCK_BYTES) + stream.readline():
            yield block.decode("utf-8", "replace").replace("\r\n", "\n").removesuffix(
                "\n"
            )
