"""The ``.warc.zst`` file format: WARC 1.1 records in Zstandard frames (RFC 8878).

A file may start with a skippable frame containing a dictionary, which may itself be compressed.
Each subsequent data frame contains one record.
"""

import base64
import hashlib
import io
from collections.abc import Iterator, Mapping, Sequence

import zstandard

_FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_SKIPPABLE_MAGICS = {
    (0x184D2A50 + variant).to_bytes(4, "little") for variant in range(16)
}
_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 2**16
_SCAN_BYTES = 2**16

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a Zstandard frame or WARC record is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its payload without HTTP headers.

    Validates the version, mandatory fields, content length, trailing blank line and digests.
    """
    header, _, body = record.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _VERSIONS:
        raise CorruptRecordError("no WARC version line")
    if not all(":" in line for line in lines):
        raise CorruptRecordError("header line without a colon")
    pairs = (line.split(":", 1) for line in lines)
    fields = {name.strip().lower(): value.strip() for name, value in pairs}
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptRecordError(f"missing {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise CorruptRecordError("no blank line after the block")
    block = body[: -len(_BLANK_LINE)]
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptRecordError(
            f"content-length {fields['content-length']} for {len(block)} bytes"
        )

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected == digest.hex():
            return
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise CorruptRecordError(f"wrong {name}")


def start_file(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples``; return its frame and a compressor that uses it.

    If there are too few samples to train on, the file is written without a dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=1024, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    return frame, zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_frames(
    stream: io.BufferedIOBase, max_bytes: int
) -> Iterator[tuple[int, bytes | CorruptRecordError]]:
    """Yield each data frame's offset with its content or error. Reading resumes after errors."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        try:
            if magic == _FRAME_MAGIC:
                yield offset, _decode_frame(stream, decompressor, max_bytes)
            elif magic not in _SKIPPABLE_MAGICS:
                raise CorruptRecordError("not a Zstandard frame")
            elif (size := int.from_bytes(_read_exact(stream, 4), "little")) > max_bytes:
                raise CorruptRecordError(f"skippable frame of over {max_bytes} bytes")
            elif magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = _create_dictionary_decompressor(
                    _read_exact(stream, size), max_bytes
                )
            else:
                _read_exact(stream, size)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            yield offset, CorruptRecordError(str(error))
            _seek_next_frame(stream, offset + 1)


def _create_dictionary_decompressor(
    dict_data: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(_FRAME_MAGIC):
        dict_data = _decode_frame(
            io.BytesIO(dict_data[4:]), zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _decode_frame(
    stream: io.BufferedIOBase, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one full frame block by block. Its magic number must already be consumed."""
    header = _FRAME_MAGIC + _read_exact(stream, 1)
    header += _read_exact(stream, zstandard.frame_header_size(header) - len(header))
    frame_decoder = decompressor.decompressobj()
    content = bytearray(frame_decoder.decompress(header))
    is_last = False
    while not is_last:
        block_header = _read_exact(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        size = 1 if bits >> 1 & 3 == _RUN_LENGTH_BLOCK else bits >> 3
        content += frame_decoder.decompress(block_header + _read_exact(stream, size))
        if len(content) > max_bytes:
            raise CorruptRecordError(f"frame of over {max_bytes} bytes")
    if zstandard.get_frame_parameters(header).has_checksum:
        content += frame_decoder.decompress(_read_exact(stream, 4))
    return bytes(content)


def _read_exact(stream: io.BufferedIOBase, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptRecordError("the file ends within a frame")
    return data


def _seek_next_frame(stream: io.BufferedIOBase, offset: int) -> None:
    """Seek to the next frame magic number at or after ``offset``, or to EOF if there is none."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_SCAN_BYTES)
        if _FRAME_MAGIC in chunk:
            stream.seek(offset + chunk.index(_FRAME_MAGIC))
            return
        if len(chunk) < _SCAN_BYTES:
            return
        offset += _SCAN_BYTES - len(_FRAME_MAGIC)
