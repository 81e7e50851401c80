"""Source and sink for web archives in the ``.warc.zst`` format.

Tasks stream files frame by frame, so memory usage depends on the largest record, not the file size.
"""

import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.files import MANIFEST, new_task_file_path, open_input, open_output
from halfstar.llm.frames import alias_columns, unwrap_rows, wrap_rows
from halfstar.llm.warc_format import (
    CorruptRecordError,
    format_record,
    parse_record,
    read_frames,
    start_file,
)
from halfstar.llm.words import batch_by_size
from halfstar.operators.lookup import Lookup, attach, distinct_keys
from halfstar.sources.storage import (
    exists,
    materialize,
    materialize_with_metrics,
    qualify_path,
    read_table,
    write_table,
)

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**21
_ROW_BYTES = 2**10
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**28,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records that refer to it. Null html becomes an
    empty payload, a null url becomes ``about:blank``, and null ids sort last. Rows with the same id
    and payload get the same record type and record id. Other columns are ignored. Empty input
    produces no archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", *alias_columns(payload=payload, digest=F.sha2(payload, 256))
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, qualify_path(pages.sparkSession, output_dir), date, file_bytes
    )
    joined = attach(hashed_pages, Lookup.materialize(originals, "digest"))
    files = joined.mapInArrow(
        write_partition, "path STRING, n_records BIGINT, max_record_bytes BIGINT"
    )
    return write_table(files, output_dir, MANIFEST)


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read one row per record from the manifest's files, or all archives if there is no manifest.

    Each row has the record's ``path``, ``offset``, ``record_type``, header ``fields`` keyed by
    lowercase name, ``payload``, ``payload_bytes`` and hex SHA-256 ``payload_digest``.
    A corrupt record has only ``path``, ``offset`` and ``error`` set, and reading continues after
    it. A record that decompresses to more than ``max_record_bytes`` is treated as corrupt unless
    the manifest lists records of that size for its file, so anything written by
    :func:`write_archives` can be read back.
    """
    limit = F.lit(max_record_bytes)
    if exists(spark, f"{input_dir}/{MANIFEST}"):
        files = read_table(spark, input_dir, MANIFEST)
        limit = F.greatest("max_record_bytes", limit)
    else:
        reader = spark.read.format("binaryFile")
        files = reader.load(
            input_dir, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
        )
    paths, metrics = materialize_with_metrics(
        files.select("path", limit.alias("max_bytes")), n=F.count("*")
    )
    return paths.repartition(max(metrics["n"], 1)).mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit's payload size and digest from its original record.

    ``original`` holds that record's header fields. All three are null if it is not in ``records``.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    metadata = materialize(records.drop("payload"))
    wrapped = wrap_rows(
        metadata, record_id=F.when(is_revisit, F.col("fields")["warc-refers-to"])
    )
    non_revisits = metadata.where(~is_revisit).withColumn(
        "record_id", F.col("fields")["warc-record-id"]
    )
    referenced = attach(
        non_revisits, distinct_keys(wrapped, "record_id"), how="left_semi"
    )
    details = F.struct(
        "payload_bytes", "payload_digest", F.to_json("fields").alias("original")
    )
    originals = referenced.groupBy("record_id").agg(F.min(details).alias("details"))
    resolved = attach(
        wrapped,
        Lookup.materialize(originals.select("record_id", "details.*"), "record_id"),
    )
    payload_columns = {
        name: F.when(F.col("row.record_type") == "revisit", F.col(name)).otherwise(
            wrapped.row[name]
        )
        for name in ("payload_bytes", "payload_digest")
    }
    return unwrap_rows(
        resolved,
        **payload_columns,
        original=F.from_json("original", "MAP<STRING,STRING>"),
    )


def _write_files(
    output_dir: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    chunks = batch_by_size(
        (_format_page_record(date, **page) for page in pages), len, _BATCH_BYTES
    )
    for first_chunk in chunks:
        path = new_task_file_path(output_dir, SUFFIX)
        n_records = 0
        max_size = 0
        dictionary_frame, compressor = start_file(first_chunk)
        with open_output(path) as file:
            file.write(dictionary_frame)
            for chunk in chain([first_chunk], chunks):
                file.write(b"".join(map(compressor.compress, chunk)))
                n_records, max_size = n_records + len(chunk), max(
                    max_size, *map(len, chunk)
                )
                if file.tell() >= file_bytes:
                    break
        entry = {"path": path, "n_records": n_records, "max_record_bytes": max_size}
        yield pa.RecordBatch.from_pylist([entry])


def _format_page_record(
    date: str,
    page_id: Any,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: Any,
) -> bytes:
    def make_record_id(source_id: Any) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}:{digest}').urn}>"

    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    rows = (row for file in files for row in _read_file_rows(**file))
    chunks = batch_by_size(
        rows, lambda row: _ROW_BYTES + row.get("payload_bytes", 0), _BATCH_BYTES
    )
    return (pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA) for chunk in chunks)


def _read_file_rows(path: str, max_bytes: int) -> Iterator[dict[str, Any]]:
    with io.BufferedReader(open_input(path), _BATCH_BYTES) as stream:
        for offset, frame in read_frames(stream, max_bytes):
            yield {"path": path, "offset": offset, **_parse_record_columns(frame)}


def _parse_record_columns(frame: bytes | CorruptRecordError) -> dict[str, Any]:
    if isinstance(frame, CorruptRecordError):
        return {"error": str(frame)}
    try:
        fields, payload = parse_record(frame)
    except CorruptRecordError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "fields": fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
