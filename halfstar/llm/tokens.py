"""Tokenize a corpus into bit-packed files sorted by ``doc_id``, and read those files back."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.llm.files import MANIFEST, new_task_file_path, open_input, open_output
from halfstar.llm.frames import alias_columns
from halfstar.llm.token_format import TokenReader, TokenWriter, min_bit_width
from halfstar.llm.words import RaggedArray, hash_strings, iter_slices, iter_text_slices
from halfstar.sources.storage import materialize, qualify_path, read_table, write_table

_SLICE_BYTES = 2**21
_CALL_BYTES = 2**16
_REMEMBERED_BYTES = 2**24
_WORDS_PER_LINE = 64
_MARKER = "\x01"
_READ_IDS = 2**20


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` JSON file and the end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and uses no context across it. Each
    task then encodes every distinct word once, which produces the same ids several times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    encoding: TokenizerConfig,
    text_bytes_per_file: int = 2**28,
    block_ids: int = 2**14,
) -> DataFrame:
    """Write each text's untruncated token ids in ascending ``doc_id`` order; return the manifest.

    The manifest lists each file's ``path``, ``n_docs``, ``n_tokens`` and ``start``, its global
    token offset. Rows are not deduplicated. Rows with the same ``doc_id`` are ordered by a hash of
    their text, and null ids sort last. Null or empty text produces only the end-of-document token.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    # Duplicate rows are interchangeable, so the input partition id can spread them across files.
    sort_keys = alias_columns(
        doc_id=F.col("doc_id").cast("bigint"),
        tie=F.xxhash64(text),
        origin=F.spark_partition_id(),
    )
    keyed_docs = docs.select(*sort_keys, text.alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length(text) + 16)).first()[0] or 0
    n_files = max(
        math.ceil(total_bytes / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    tokenizer_json = Path(encoding.tokenizer_file).read_text(encoding="utf-8")
    files = materialize(
        keyed_docs.repartitionByRange(
            n_files, F.asc_nulls_last("doc_id"), "tie", "origin"
        )
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "tie")
        .select("doc_id", "text")
        .mapInArrow(
            partial(
                _write_file,
                qualify_path(spark, output_dir),
                tokenizer_json,
                encoding,
                block_ids,
            ),
            "number BIGINT, path STRING, n_docs BIGINT, n_tokens BIGINT",
        )
        .filter(F.col("n_docs") > 0)
    )
    # There is only one row per task, so an unpartitioned window is fine for the running total.
    start = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")
    return write_table(
        files.withColumn("start", start).drop("number"), output_dir, MANIFEST
    )


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers; decode it with ``numpy.frombuffer(ids, "<u4")``. A corrupt file fails the job.
    """
    files = read_table(spark, input_dir, MANIFEST).select("path", "start")
    return files.repartitionByRange(max(files.count(), 1), "start").mapInArrow(
        _read_files, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


class _WordEncoder:
    """Encodes texts word by word, using a bounded cache of token ids per word.

    Cache lookups use the word's hash, then compare the word itself to guard against collisions.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([""])
        self._ids = _encode_texts(tokenizer, self._words)
        self._hashes = hash_strings(self._words)
        self._places = np.zeros(1, np.int32)
        self._is_reused = np.ones(1, bool)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_unused()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices.to_numpy())
        return RaggedArray(ids.values, ids.bounds[words.offsets.to_numpy()])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        hashes = hash_strings(words)
        order = hashes.argsort()
        words, hashes = words.take(order), hashes[order]
        slots = self._hashes.searchsorted(hashes)
        cache_indices = self._places.take(slots, mode="clip")
        is_new = np.asarray(pc.not_equal(self._words.take(cache_indices), words))
        self._is_reused[cache_indices[~is_new]] = True

        new_words = words.filter(is_new)
        cached_ids = self._ids
        cache_indices[is_new] = len(cached_ids) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = RaggedArray(
            np.concatenate((cached_ids.values, new_ids.values)),
            np.concatenate(
                (cached_ids.bounds, new_ids.bounds[1:] + cached_ids.bounds[-1])
            ),
        )
        self._hashes = np.insert(self._hashes, slots[is_new], hashes[is_new])
        self._places = np.insert(self._places, slots[is_new], cache_indices[is_new])
        self._is_reused = np.pad(self._is_reused, (0, len(new_words)))
        indices_in_input_order = np.empty_like(cache_indices)
        indices_in_input_order[order] = cache_indices
        return indices_in_input_order

    def _forget_unused(self) -> None:
        """Evict words with no cache hits since the last eviction, except for the first entry."""
        self._is_reused[0] = True
        retained_indices = np.flatnonzero(self._is_reused)
        slot_mask = self._is_reused[self._places]
        self._words, self._ids = self._words.take(retained_indices), self._ids.take(
            retained_indices
        )
        self._hashes = self._hashes[slot_mask]
        self._places = (
            self._is_reused.cumsum(dtype=np.int32)[self._places[slot_mask]] - 1
        )
        self._is_reused = np.zeros(len(retained_indices), bool)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in long marker-delimited lines, since one tokenizer call per word is slow.

        Falls back to per-word encoding unless the marker is a single token that occurs in no word.
        """
        marker_ids = self._tokenizer.encode(_MARKER, add_special_tokens=False).ids
        delimited_words = pc.binary_join_element_wise(words, _MARKER, " ")
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, delimited_words), " "
        )
        ids = _encode_texts(self._tokenizer, lines).values
        word_ends = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) != 1 or len(word_ends) != len(words):
            return _encode_texts(self._tokenizer, words)
        return RaggedArray.of_sizes(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    list_type = pa.list_(pa.uint32())
    chunks = [pa.array([], list_type)]
    for rows in iter_slices(pc.binary_length(texts).to_numpy(), _CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
    return RaggedArray.from_arrow(pa.concat_arrays(chunks))


def _encode_once_per_run(
    encode: Callable[[pa.Array], RaggedArray], texts: pa.Array
) -> RaggedArray:
    """Encode consecutive duplicates once, since documents upsampled by a data mix are adjacent."""
    is_run_start = np.append(True, pc.not_equal(texts[1:], texts[:-1]))
    return encode(texts.filter(is_run_start)).take(is_run_start.cumsum() - 1)


def _write_file(
    output_dir: str,
    tokenizer_json: str,
    encoding: TokenizerConfig,
    block_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _WordEncoder(tokenizer)
        if encoding.by_word
        else partial(_encode_texts, tokenizer)
    )
    bits = min_bit_width(max(encoding.end_id, *tokenizer.get_vocab().values()) + 1)

    path = new_task_file_path(output_dir, ".ids")
    with open_output(path) as file:
        writer = TokenWriter(file, bits, block_ids)
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            ids = _encode_once_per_run(encode, batch["text"])
            terminated_ids = np.insert(ids.values, ids.bounds[1:], encoding.end_id)
            writer.append(
                batch["doc_id"], RaggedArray.of_sizes(terminated_ids, ids.sizes + 1)
            )
            pa.default_memory_pool().release_unused()
        n_docs, n_tokens = writer.finish()
    partition_id = TaskContext.get().partitionId()
    yield pa.record_batch(
        {
            "number": [partition_id],
            "path": [path],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_input(entry["path"]) as file:
            reader = TokenReader(file)
            for doc_slice in iter_slices(np.diff(reader.bounds), _READ_IDS):
                bounds = reader.bounds[doc_slice.start : doc_slice.stop + 1]
                ids = RaggedArray(
                    reader.read(bounds[0], bounds[-1]).astype("<u4"), bounds - bounds[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": bounds[:-1] + entry["start"],
                        "n_tokens": ids.sizes,
                        "ids": [ids[i].tobytes() for i in range(len(ids))],
                    }
                )
