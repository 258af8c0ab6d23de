import hashlib
import struct
from datetime import datetime, timezone
from itertools import accumulate

import pytest
import zstandard

from ratecast.errors import IntegrityError
from ratecast.llm import warc
from ratecast.llm.warc import DICTIONARY_MAGIC, read_warc, write_warc
from ratecast.scratch import create_small_df
from tests.llm import samples


def create_pages_df(spark, rows):
    return samples.with_clashing_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def page(page_id):
    return f"<!DOCTYPE html><html><nav>{samples.generate_text('menu', 60)}</nav><p>{samples.generate_text(page_id, 40)}</p></html>"


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_edge_case_pages_round_trip_as_response_and_revisit_records(
    spark, configure, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    at_dedup_threshold = "é" * 500
    below_dedup_threshold = "x" * 999
    url = "http://example.com/"
    # A synthetic page and URL that mimic WARC record delimiters and headers.
    injection_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    injection_url = "http://example.com/é: \r\nPage-ID: 7"
    cases = [
        ((1, url, at_dedup_threshold), 3),
        ((None, url, at_dedup_threshold), 3),
        ((3, url, at_dedup_threshold), None),
        ((3, url, at_dedup_threshold), None),
        ((4, url, below_dedup_threshold), None),
        ((5, url, below_dedup_threshold), None),
        ((6, None, None), None),
        ((7, "", ""), None),
        ((8, injection_url, injection_html), None),
        ((-9, url, samples.generate_text(9, 500_000)), None),
    ]
    output_dir = str(tmp_path / "web archives")
    write_warc(create_pages_df(spark, [row for row, _ in cases]), output_dir)

    def build_expected_record(page_id, target_uri, html, original_id):
        payload = (html or "").encode()
        target_uri = (
            "about:blank"
            if target_uri is None
            else target_uri.replace("\r\n", "%0D%0A")
        )
        record_fields = (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, payload)
        )
        return (
            page_id,
            target_uri,
            *record_fields,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )

    records = read_warc(spark, output_dir).collect()
    assert samples.to_sorted_tuples(records) == samples.to_sorted_tuples(
        build_expected_record(*row, original_id) for row, original_id in cases
    )


def test_records_support_random_access_with_embedded_dictionary(spark, tmp_path):
    pages = create_pages_df(
        spark,
        [
            (page_id, f"http://example.com/{page_id}", page(page_id))
            for page_id in range(600)
        ],
    )
    warc_date = datetime(2020, 1, 2, 12, tzinfo=timezone.utc)
    index = write_warc(
        pages.repartition(2), str(tmp_path), warc_date, dictionary_records=200
    ).collect()
    assert (
        len({row.archive for row in index}) == 2
        and read_warc(spark, str(tmp_path)).count() == len(index) == 600
    )

    for row in index[::50]:
        archive = (tmp_path / row.archive).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
        frame = archive[row.offset :][: row.length]
        assert (
            magic == DICTIONARY_MAGIC
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, block = record.decode().split("\r\n\r\n", 1)
        assert (
            header.startswith("WARC/1.1\r\nWARC-Type: response")
            and "WARC-Date: 2020-01-02T12:00:00Z" in header
        )
        assert header.endswith(f"Content-Length: {len(block) - 4}") and block.endswith(
            page(row.page_id) + "\r\n\r\n"
        )
        assert row.length < 0.6 * len(zstandard.compress(record))


def test_truncated_archive_raises(spark, tmp_path):
    # Simulate corruption: the record is shorter than its Content-Length.
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    )
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_detects_truncation_at_any_offset_within_frame(tmp_path):
    blocks = [b"first", b"", b"third\r\n\r\n"]
    dictionary = b"WARC/1.1\r\nContent-Length: "
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
    frames += [
        compressor.compress(b"%b%d\r\n\r\n%b\r\n\r\n" % (dictionary, len(block), block))
        for block in blocks
    ]
    archive_bytes = b"".join(frames)
    frame_ends = list(accumulate(map(len, frames)))

    # Simulate corruption: truncate the archive at every byte offset.
    for length in range(len(archive_bytes) + 1):
        (archive := tmp_path / f"{length}.warc.zst").write_bytes(archive_bytes[:length])
        records = warc._read_records(archive.as_uri())
        if length in frame_ends:
            assert [block for _, block in records] == blocks[: frame_ends.index(length)]
        else:
            with pytest.raises(IntegrityError, match="cut off"):
                list(records)


def test_reads_records_spanning_multiple_frames(tmp_path):
    parts = [
        b"WARC/1.1\r\nContent-Len",
        b"gth: 5\r\nWARC-Type: resource\r\n\r\nab",
        b"cde\r\n",
        b"\r\n",
    ]
    (archive := tmp_path / "parts.warc.zst").write_bytes(
        b"".join(map(zstandard.compress, 2 * parts))
    )
    assert [block for _, block in warc._read_records(archive.as_uri())] == [
        b"abcde",
        b"abcde",
    ]


@pytest.mark.parametrize("damage", ["cut between records", "missing", "unlisted"])
def test_rejects_archives_that_do_not_match_index(spark, tmp_path, damage):
    pages = create_pages_df(
        spark,
        [
            (page_id, f"http://example.com/{page_id}", page(page_id))
            for page_id in range(20)
        ],
    )
    last_entry = (
        write_warc(pages.repartition(2), str(tmp_path))
        .orderBy("offset", ascending=False)
        .first()
    )
    archive = tmp_path / last_entry.archive

    # Simulate corruption that leaves every remaining frame intact.
    if damage == "missing":
        archive.unlink()
    elif damage == "unlisted":
        (tmp_path / "copy.warc.zst").write_bytes(archive.read_bytes())
    else:
        archive.write_bytes(archive.read_bytes()[: last_entry.offset])
    with pytest.raises(IntegrityError, match="index lists"):
        read_warc(spark, str(tmp_path))
