"""A file format for token ids, bit-packed to the minimum width the vocabulary requires.

All numbers are little-endian. A file contains, in order:

- byte-aligned blocks of ``block_ids`` packed ids (the last block may have fewer);
- the byte offset of each block and the end offset of the last, then each block's CRC-32;
- each document's id, then each document's starting token offset and the total token count;
- the trailer, which stores the bit width and the lengths of these tables of 64-bit integers.

Documents with a null id come last and are omitted from the document id table.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from halfstar.llm.words import RaggedArray

_MAGIC = b"PACKIDS1"
# Bits per id, ids per block, block count, non-null document id count, document count, magic number.
_TRAILER_FORMAT = "<5q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_EMPTY_ARRAY = np.empty(0, np.int64)


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids contiguously using ``bits`` bits each, least significant bit first."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit in {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    unpacked = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(unpacked.reshape(-1, 32)[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)``."""
    lanes = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (lanes[bit_offsets >> 3] >> (bit_offsets & 7) & (2**bits - 1)).astype(
        np.uint32
    )


class TokenWriter:
    """Appends documents to a new token file, buffering at most one block of ids."""

    def __init__(self, file: pa.NativeFile, bits: int, block_ids: int):
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._offsets, self._checksums = [0], []
        self._doc_ids = [_EMPTY_ARRAY]
        self._sizes = [_EMPTY_ARRAY]

    def append(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        """Append documents and their token ids."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._sizes.append(token_ids.sizes)
        self._pending = np.concatenate((self._pending, token_ids.values))
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Write the last block, tables and trailer; return the document and token counts."""
        if len(self._pending):
            self._write_block()
        doc_ids = np.concatenate(self._doc_ids)
        sizes = np.concatenate(self._sizes)
        for table in (self._offsets, self._checksums, doc_ids, [0], np.cumsum(sizes)):
            self._file.write(np.asarray(table, "<i8").tobytes())
        lengths = len(self._checksums), len(doc_ids), len(sizes)
        self._file.write(
            struct.pack(_TRAILER_FORMAT, self._bits, self._block_ids, *lengths, _MAGIC)
        )
        return len(sizes), int(sizes.sum())

    def _write_block(self) -> None:
        block = pack_ids(self._pending[: self._block_ids], self._bits)
        self._pending = self._pending[self._block_ids :]
        self._file.write(block)
        self._offsets.append(self._offsets[-1] + len(block))
        self._checksums.append(zlib.crc32(block))


class TokenReader:
    """Random-access reader. Document ``doc_ids[i]`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(file.size() - _TRAILER_BYTES, 0)
        trailer = file.read_at(_TRAILER_BYTES, trailer_offset)
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.bits, self._block_ids, n_blocks, n_doc_ids, n_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        table_ends = np.cumsum([n_blocks + 1, n_blocks, n_doc_ids, n_docs + 1])
        table_bytes = 8 * int(table_ends[-1])
        tables = np.frombuffer(
            file.read_at(table_bytes, trailer_offset - table_bytes), "<i8"
        )
        self._offsets, self._checksums, doc_ids, self.bounds = np.split(
            tables, table_ends[:-1]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids), pa.nulls(n_docs - n_doc_ids, pa.int64())]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, fetching only the required blocks."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"{start} to {stop} is not within the {self.bounds[-1]} ids"
            )
        chunks = [np.empty(0, np.uint32)]
        block_size = self._block_ids
        for offset in range(start - start % block_size, stop, block_size):
            block = self._block(offset // block_size)
            chunks.append(
                unpack_ids(
                    block,
                    self.bits,
                    max(start - offset, 0),
                    min(stop - offset, block_size),
                )
            )
        return np.concatenate(chunks)

    def _block(self, index: int) -> bytes:
        start, stop = self._offsets[index : index + 2].tolist()
        block = self._file.read_at(stop - start, start)
        if zlib.crc32(block) != self._checksums[index]:
            raise ValueError(f"block {index} is damaged")
        return block
