import os
import zlib
from pathlib import Path
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.llm import queries, tokens
from halfstar.llm.token_format import (
    TokenReader,
    TokenWriter,
    min_bit_width,
    pack_ids,
    unpack_ids,
)
from halfstar.llm.words import RaggedArray, split_words
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_packed_file(ids, bits):
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink, bits, block_ids=37)
    writer.append(
        pa.array([7, None]), RaggedArray.of_sizes(ids, np.array([10, len(ids) - 10]))
    )
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_packs_ids_with_minimum_bit_width():
    assert [min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    assert pack_ids(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_reads_arbitrary_token_ranges(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=500, dtype=np.uint32)
    assert np.array_equal(unpack_ids(pack_ids(ids, bits), bits, 3, 500), ids[3:])
    reader = TokenReader(pa.BufferReader(make_packed_file(ids, bits)))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [7, None],
        [0, 10, 500],
    )
    for start, stop in ((0, 500), (36, 38), (37, 74), (499, 500), (500, 500)):
        assert np.array_equal(reader.read(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.read(0, 501)


def test_detects_corruption_only_in_accessed_blocks():
    ids = np.arange(500, dtype=np.uint32)
    data = make_packed_file(ids, 9)
    # Simulate corruption by overwriting the first byte.
    reader = TokenReader(pa.BufferReader(b"\xff" + data[1:]))
    assert np.array_equal(reader.read(37, 500), ids[37:])
    with pytest.raises(ValueError, match="damaged"):
        reader.read(36, 37)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(data[:-1]))


def test_word_encoder_matches_tokenizer_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encode = tokens._WordEncoder(tokenizer)
    latin_characters = " ".join(map(chr, range(0x250)))
    for text in [
        *(" ".join(generate_words(seed % 3, 300)) for seed in range(9)),
        latin_characters,
        "",
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text]))[0].tolist() == expected


def test_word_encoder_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokens, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encode = tokens._WordEncoder(tokenizer)
    for text in ("one two three", "three four One"):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_tokens_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    rows = [(-5 + 2**40 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(i, " ".join(generate_words(i, 30))) for i in range(100)] + [
        (50, " ".join(generate_words(50, 30)))
    ] * 60
    rows = [*sorted(rows, key=lambda row: row[0]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "tie", "start")
    config = tokens.TokenizerConfig(tokenizer_file(name), end_id=1, by_word=by_word)
    assert tokens.write_tokens(docs, str(tmp_path), config, block_ids=100).count() > 1

    stored_rows = tokens.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(config.tokenizer_file)
    start = 0
    for (doc_id, text), row in zip(rows, stored_rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_consecutive_duplicates_are_encoded_once():
    encode = MagicMock(side_effect=split_words)
    ids = tokens._encode_once_per_run(
        encode, pa.array(["a b", "a b", "", "c", "c", "c", "a b"])
    )
    assert encode.call_args.args[0].to_pylist() == ["a b", "", "c", "a b"]
    assert ids.sizes.tolist() == [2, 2, 0, 1, 1, 1, 2]


def test_pack_tokens_reports_offset_and_checksum_per_document(spark, small_folder):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    start = 0
    expected = []
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")["doc_id", "text"]
    for doc_id, text in sorted(docs.collect()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows_equal(queries.pack_tokens(spark, small_folder), expected)
