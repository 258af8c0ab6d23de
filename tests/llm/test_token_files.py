import numpy as np
import pytest
import xxhash

from ratecast.llm.queries import BYTE_TOKENIZER
from ratecast.llm.storage import create_file
from ratecast.llm.token_files import read_token_files, shard_name, write_token_files
from tests.llm import brute_force, samples


def document_sort_key(doc_id, text):
    signed_hash = int.from_bytes(
        xxhash.xxh64_digest((text or "").encode(), 42), "big", signed=True
    )
    return doc_id is not None, doc_id or 0, signed_hash


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, configure, odd_documents, byte_vocabulary, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    output_dir = tmp_path / "token files"
    manifest = sorted(
        write_token_files(odd_documents, str(output_dir), byte_vocabulary).collect()
    )
    sorted_texts = sorted(
        samples.make_edge_case_texts(), key=lambda row: document_sort_key(*row)
    )
    expected = [brute_force.token_ids(BYTE_TOKENIZER, text) for _, text in sorted_texts]
    offsets = np.cumsum([0, *map(len, expected)]).tolist()

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in sorted_texts]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [(row.start, row.start + row.n_tokens) for row in rows] == list(
        zip(offsets, offsets[1:])
    )

    def memmap_shard(shard, extension, dtype):
        return np.memmap(
            output_dir / f"{shard_name(shard.shard)}.{extension}", dtype, "r"
        )

    assert len(manifest) > 2
    assert np.concatenate(
        [memmap_shard(shard, "tokens", "<u2") for shard in manifest]
    ).tolist() == sum(expected, [])
    assert [
        shard.base + offset
        for shard in manifest
        for offset in memmap_shard(shard, "offsets", "<u8")[:-1]
    ] == offsets[:-1]


def test_ids_exceeding_uint16_are_stored_as_uint32(spark, byte_vocabulary, tmp_path):
    [shard] = write_token_files(
        samples.create_documents_df(spark, [(1, "")]),
        str(tmp_path),
        byte_vocabulary,
        70_000,
    ).collect()
    assert shard.id_type == "<u4"
    assert read_token_files(spark, str(tmp_path)).first().ids == (70_000).to_bytes(
        4, "little"
    )


def test_empty_input_writes_no_shards(spark, no_documents, byte_vocabulary, tmp_path):
    assert write_token_files(no_documents, str(tmp_path), byte_vocabulary).count() == 0
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_non_empty_output_dir_without_modifying_it(
    no_documents, byte_vocabulary, tmp_path
):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, str(tmp_path), byte_vocabulary)
    assert [path.name for path in tmp_path.iterdir()] == ["mine.txt"]


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), create_file(
        tmp_path.as_uri(), "shard"
    ) as stream:
        stream.write(b"ha")
        raise ConnectionError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with create_file(tmp_path.as_uri(), "shard") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_truncated_shard_raises_on_read(spark, byte_vocabulary, tmp_path):
    write_token_files(
        samples.create_documents_df(spark, [(1, samples.generate_text(1, 50))]),
        str(tmp_path),
        byte_vocabulary,
    )
    # Simulate corruption by removing the last token ID.
    [tokens_path] = tmp_path.glob("*.tokens")
    tokens_path.write_bytes(tokens_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="smaller than requested"):
        read_token_files(spark, str(tmp_path)).collect()
