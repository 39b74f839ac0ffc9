"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

A file contains blocks of packed ids, a block index, a document index and a trailer. Blocks are
byte-aligned, and id i of a block starts at bit i * width, least significant bit first. Index
entries are pairs of little-endian 64-bit integers: (position of the first id, byte offset) for each
block and for the end of the last block, and (doc_id, number of ids) for each document.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from trendstar.llm.arrays import sizes_to_offsets

MAGIC = b"TOKBITS1"
# Bits per id, block count, document count and magic bytes.
TRAILER_FORMAT = "<qqq8s"
BLOCK_IDS = 2**16


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"id {ids.max()} does not fit in {width} bits")
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(bits.reshape(-1, 32)[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ids with a vectorised shift and mask of the 64-bit word at each id's first byte."""
    words = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=(1,))
    bit_positions = bit_offset + np.arange(count) * width
    return (
        (words[bit_positions >> 3] >> (bit_positions & 7)) & (2**width - 1)
    ).astype("<u4")


class TokenWriter:
    """Streaming writer for a token file. Documents must be added in ascending `doc_id` order."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream, self._width = stream, width
        self._blocks = [(0, 0)]
        self._documents = [np.empty((0, 2), np.int64)]

    @property
    def n_tokens(self) -> int:
        return self._blocks[-1][0]

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._documents.append(np.column_stack([doc_ids, np.diff(offsets)]))
        for start in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[start : start + BLOCK_IDS]
            self._stream.write(pack(block, self._width))
            self._blocks.append((self.n_tokens + len(block), self._stream.tell()))

    def finish(self) -> np.ndarray:
        """Write the indexes and trailer, and return the file's document ids."""
        documents = np.concatenate(self._documents)
        self._stream.write(
            np.concatenate([self._blocks, documents]).astype("<i8").tobytes()
        )
        trailer_fields = (self._width, len(self._blocks) - 1, len(documents))
        self._stream.write(struct.pack(TRAILER_FORMAT, *trailer_fields, MAGIC))
        return documents[:, 0]


class TokenReader:
    """Random-access token file reader. Document `doc_ids[i]` starts at token `offsets[i]`."""

    def __init__(self, file: pa.NativeFile):
        trailer_size = struct.calcsize(TRAILER_FORMAT)
        trailer = file.read_at(trailer_size, max(file.size() - trailer_size, 0))
        if len(trailer) < trailer_size or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        self.width, n_blocks, n_documents, _ = struct.unpack(TRAILER_FORMAT, trailer)
        size = 16 * (n_blocks + 1 + n_documents)
        indexes = np.frombuffer(
            file.read_at(size, file.size() - trailer_size - size), "<i8"
        )
        blocks, documents = np.split(indexes.reshape(-1, 2), [n_blocks + 1])
        self._file, (self._block_starts, self._block_bytes) = file, blocks.T.copy()
        self.doc_ids = documents[:, 0].copy()
        self.offsets = sizes_to_offsets(documents[:, 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`), reading only the bytes needed."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block = np.searchsorted(self._block_starts, start, side="right") - 1
            count = min(end, self._block_starts[block + 1]) - start
            byte_offset, bit_offset = divmod(
                (start - self._block_starts[block]) * self.width, 8
            )
            n_bytes = (bit_offset + count * self.width + 7) // 8
            packed = self._file.read_at(n_bytes, self._block_bytes[block] + byte_offset)
            chunks.append(unpack(packed, self.width, count, bit_offset))
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.offsets[row], self.offsets[row + 1])
