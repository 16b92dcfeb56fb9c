"""A file format that stores documents as token ids, readable with or without Spark.

The token ids of all documents are concatenated and split into fixed-length blocks. Each block is
transposed into bit or byte planes, and each plane is compressed separately with Zstandard. The
high-order planes are nearly constant, so this compresses better than the raw ids do.

All numbers are little-endian. A file contains these sections, in order:

    chunks      per block, its compressed planes from least to most significant
    index       per block and plane, the compressed size (32 bits)
    documents   per document, its id and token count (64 bits each)
    trailer     the magic bytes, the document and token counts, and the `PlaneLayout`
"""

import struct
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard

from aislepulse.llm.arrays import Ragged, lengths_to_offsets

_MAGIC = b"IDPLANE1"
_TRAILER = struct.Struct("<8sqqiii")


class PlaneLayout(NamedTuple):
    """Encoding parameters: ids per block, bytes per id (2 or 4) and plane bit width (1 or 8)."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose a block of token ids into planes, one per row."""
        byte_matrix = (
            token_ids.astype(f"<u{self.id_bytes}")
            .view(np.uint8)
            .reshape(len(token_ids), self.id_bytes)
        )
        if self.plane_bits == 8:
            return byte_matrix.T
        return np.packbits(
            np.unpackbits(byte_matrix, axis=1, bitorder="little").T, axis=1
        )

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct a block's `count` token ids from its planes."""
        byte_matrix = planes.T
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count).T
            byte_matrix = np.packbits(bits, axis=1, bitorder="little")
        return (
            np.ascontiguousarray(byte_matrix)
            .view(f"<u{self.id_bytes}")
            .ravel()
            .astype(np.uint32)
        )


class PlaneWriter:
    """Sequential file writer that buffers less than one block of token ids between appends."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._sizes: list[int] = []
        self._documents: list[np.ndarray] = []
        self.n_docs = self.n_ids = 0

    def append(self, doc_ids: np.ndarray, token_ids: Ragged) -> None:
        """Append documents and their token ids."""
        self._documents.append(
            np.column_stack([doc_ids, token_ids.lengths]).astype("<i8")
        )
        self.n_docs += len(doc_ids)
        self.n_ids += len(token_ids.values)
        self._pending = np.concatenate([self._pending, token_ids.values])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the index, document table and trailer."""
        if len(self._pending):
            self._write_block()
        for table in (np.array(self._sizes, "<u4"), *self._documents):
            self._stream.write(table.tobytes())
        self._stream.write(
            _TRAILER.pack(_MAGIC, self.n_docs, self.n_ids, *self._layout)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            compressed = self._compressor.compress(plane.tobytes())
            self._stream.write(compressed)
            self._sizes.append(len(compressed))


class PlaneReader:
    """Random-access file reader. Document `doc_ids[i]` spans tokens `starts[i]:starts[i + 1]`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        if trailer_offset < 0 or self._read(trailer_offset, len(_MAGIC)) != _MAGIC:
            raise ValueError("not a whole file of token ids")
        _, n_docs, self.n_ids, *layout = _TRAILER.unpack(
            self._read(trailer_offset, _TRAILER.size)
        )
        self.layout = PlaneLayout(*layout)

        documents_offset = trailer_offset - 16 * n_docs
        documents = np.frombuffer(
            self._read(documents_offset, 16 * n_docs), "<i8"
        ).reshape(-1, 2)
        self.doc_ids = documents[:, 0].copy()
        self.starts = lengths_to_offsets(documents[:, 1])
        index_bytes = 4 * self.layout.planes * -(-self.n_ids // self.layout.block_ids)
        sizes = np.frombuffer(
            self._read(documents_offset - index_bytes, index_bytes), "<u4"
        )
        self._plane_offsets = lengths_to_offsets(sizes)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the chunks that contain them."""
        start_block = start // self.layout.block_ids
        stop_block = -(-stop // self.layout.block_ids)
        blocks = [
            np.empty(0, np.uint32),
            *map(self._block, range(start_block, stop_block)),
        ]
        base_offset = start_block * self.layout.block_ids
        return np.concatenate(blocks)[start - base_offset : stop - base_offset]

    def _block(self, block_index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        num_planes = self.layout.planes
        offsets = self._plane_offsets[
            block_index * num_planes : (block_index + 1) * num_planes + 1
        ]
        chunk = np.frombuffer(
            self._read(offsets[0], offsets[-1] - offsets[0]), np.uint8
        )
        compressed_planes = np.split(chunk, offsets[1:-1] - offsets[0])
        data = np.frombuffer(
            b"".join(map(self._decompressor.decompress, compressed_planes)), np.uint8
        )
        count = min(block_size, self.n_ids - block_index * block_size)
        return self.layout.join(data.reshape(num_planes, -1), count)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
