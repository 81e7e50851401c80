import base64
import hashlib
import io
import shutil

import pytest
import zstandard

from halfstar.llm.warc import read_archives, resolve_revisits, write_archives
from halfstar.llm.warc_format import (
    CorruptRecordError,
    format_record,
    parse_record,
    read_frames,
)
from halfstar.session import create_small_dataframe
from tests.comparison import to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# All records in this module, including the corrupt ones, are synthetic test data.
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01",
}
RECORD = format_record(FIELDS, b"hello")


def skippable(magic, content):
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def read_record_contents(data, max_bytes=2**20):
    frames = read_frames(io.BytesIO(data), max_bytes)
    return [
        None if isinstance(content, CorruptRecordError) else content
        for _, content in frames
    ]


def test_pages_round_trip_across_multiple_files_with_dictionaries(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(seed, 1200)) + "\r\n\r\n" for seed in range(600)
    ]
    rows = [
        (i, "http://example.org/\r\nInjected: é", text) for i, text in enumerate(texts)
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), "digest", "payload"
    )
    files = write_archives(pages.coalesce(1), str(tmp_path), file_bytes=1000)
    (tmp_path / "part-of-a-lost-attempt.warc.zst").write_bytes(
        zstandard.compress(RECORD)
    )

    records = read_archives(spark, str(tmp_path)).collect()
    assert len(records) == len(rows)
    assert {
        int(record.fields["page-id"]): bytes(record.payload) for record in records
    } == {i: (text or "").encode() for i, text in enumerate(texts)}
    assert not any("injected" in record.fields for record in records)
    assert files.count() > 1
    with open(files.first().path.removeprefix("file:"), "rb") as file:
        assert file.read(4) == bytes.fromhex("5d2a4d18")


def test_large_duplicate_payloads_become_revisits_of_smallest_id(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    rows = [(7, None, large), (3, None, large), (3, None, large), (None, None, large)]
    rows += [(1, None, small), (2, None, small)]
    write_archives(create_small_dataframe(spark, rows, PAGES_SCHEMA), str(tmp_path))
    records = resolve_revisits(read_archives(spark, str(tmp_path))).selectExpr(
        "fields['page-id'] AS id", "record_type", "payload_bytes", "original['page-id']"
    )
    assert to_tuples(records.orderBy("id")) == [
        (None, "revisit", 100, "3"),
        ("1", "response", 99, None),
        ("2", "response", 99, None),
        *[("3", "response", 100, None)] * 2,
        ("7", "revisit", 100, "3"),
    ]


def test_record_size_limit_applies_only_to_external_archives(spark, tmp_path):
    pages = create_small_dataframe(
        spark, [(1, None, "x" * 300_000), (2, None, "small")], PAGES_SCHEMA
    ).coalesce(1)
    [file] = write_archives(pages, str(tmp_path / "own")).collect()
    (tmp_path / "foreign").mkdir()
    shutil.copy(file.path.removeprefix("file:"), tmp_path / "foreign")
    for folder, expected_bytes in (("own", 300_000), ("foreign", None)):
        records = read_archives(spark, str(tmp_path / folder), max_record_bytes=200_000)
        assert to_tuples(records.orderBy("offset").select("payload_bytes")) == [
            (expected_bytes,),
            (5,),
        ]


def test_discovers_external_archives_and_reports_corrupt_records_inline(
    spark, tmp_path
):
    frame = zstandard.compress(RECORD)
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc.zst").write_bytes(
        frame + zstandard.compress(b"junk") + frame
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    records = read_archives(spark, str(tmp_path)).select(
        "offset", "payload_bytes", "error"
    )
    assert [tuple(record)[1:] for record in records.orderBy("offset").collect()] == [
        (5, None),
        (None, "no WARC version line"),
        (5, None),
    ]


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_uncompressed_and_compressed_dictionaries(store):
    records = [
        format_record(FIELDS, " ".join(generate_words(seed, 40)).encode())
        for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2000, records)
    frames = b"".join(
        map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records)
    )
    dictionary_frame = skippable(0x184D2A5D, store(dictionary.as_bytes()))
    assert (
        read_record_contents(
            dictionary_frame + skippable(0x184D2A50, b"extension") + frames
        )
        == records
    )
    assert read_record_contents(frames) == [None] * len(records)


def test_reader_recovers_after_corrupt_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    bit_flipped = frame[:30] + bytes([frame[30] ^ 1]) + frame[31:]
    decompression_bomb = zstandard.compress(bytes(2**22))
    for corrupt_frame in (
        bit_flipped,
        decompression_bomb,
        b"garbage" * 20_000,
        frame[:-9],
    ):
        assert read_record_contents(frame + corrupt_frame + frame) == [
            RECORD,
            None,
            RECORD,
        ]
    assert read_record_contents(frame + frame[:-1]) == [RECORD, None]
    assert read_record_contents(decompression_bomb, max_bytes=2**22) == [bytes(2**22)]
    assert read_record_contents(b"") == []


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        (b"WARC/1.1", b"WARC/9", "version"),
        (b"WARC-Date:", b"Date:", "missing warc-date"),
        (b"WARC-Date:", b"WARC-Date", "colon"),
        (b"Length: 5", b"Length: 6", "content-length"),
        (b"Length: 5", b"Length: five", "content-length"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"WARC-Type", b"WARC-Block-Digest: sha256:00\r\nWARC-Type", "digest"),
    ],
)
def test_rejects_invalid_records(old, new, message):
    with pytest.raises(CorruptRecordError, match=message):
        parse_record(RECORD.replace(old, new))


def test_accepts_folded_header_fields_and_base32_digests():
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    record = format_record(
        {**FIELDS, "WARC-Payload-Digest": digest, "Note": "a\r\n b"}, b"hello"
    )
    fields, payload = parse_record(record)
    assert (fields["note"], payload) == ("a b", b"hello")
