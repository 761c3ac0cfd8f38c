"""A file format that stores token ids as compressed bit or byte planes.

The high bits of ids vary far less than the low bits, so they compress better separately. Files are
little-endian and contain:

1. Chunks of ``chunk_ids`` ids each (the last may be shorter). Plane p of a chunk holds the p-th bit
   or byte of each id and is stored as one zstandard frame with a checksum.
2. The chunk index: the 64-bit offset of every plane, followed by the end offset of the last.
3. The document index: one ``DOCUMENT_DTYPE`` record per document, in the order of their token ids.
4. The footer: the index offset, the number of ids, the ``PlaneLayout`` and eight magic bytes.
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from freshet.llm.tokenizing import ID_TYPE

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<QQIBB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class PlaneLayout(NamedTuple):
    """Chunk and plane dimensions. ``plane_bits`` is 1 for bit planes and 8 for byte planes."""

    chunk_ids: int
    plane_bits: int
    n_planes: int


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.zeros(0, ID_TYPE)
        self._offsets = [0]
        self._documents = []
        self.n_ids = 0

    def append(self, doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        columns = doc_ids.fill_null(0).to_numpy(), is_null, n_tokens
        self._documents.append(np.rec.fromarrays(columns, DOCUMENT_DTYPE).tobytes())
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Write the last chunk, both indexes and the footer."""
        if len(self._pending):
            self._write_chunk()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.writelines(self._documents)
        footer = struct.pack(
            _FOOTER_FORMAT, self._offsets[-1], self.n_ids, *self._layout, _MAGIC
        )
        self._stream.write(footer)

    def _write_chunk(self) -> None:
        chunk_size, bits, n_planes = self._layout
        chunk, self._pending = self._pending[:chunk_size], self._pending[chunk_size:]
        for plane_idx in range(n_planes):
            plane = (chunk >> plane_idx * bits).astype(np.uint8)
            frame = self._compressor.compress(
                np.packbits(plane & 1) if bits == 1 else plane
            )
            self._offsets.append(self._offsets[-1] + self._stream.write(frame))


class PlaneReader:
    """Reads any range of ids from a file, decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of token planes")
        index_offset, self.n_ids, *layout, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()
        indexes = file.read_at(footer_offset - index_offset, index_offset)
        n_offsets = -(-self.n_ids // self._layout.chunk_ids) * self._layout.n_planes + 1
        self._offsets = np.frombuffer(indexes, "<u8", n_offsets).tolist()
        self.documents = np.frombuffer(indexes, DOCUMENT_DTYPE, offset=8 * n_offsets)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"{start} to {end} is not a range of the file's {self.n_ids} ids"
            )
        chunk_size = self._layout.chunk_ids
        chunks = [
            self._read_chunk(i)
            for i in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _read_chunk(self, chunk_idx: int) -> np.ndarray:
        chunk_size, bits, n_planes = self._layout
        ids = np.zeros(min(chunk_size, self.n_ids - chunk_idx * chunk_size), ID_TYPE)
        for plane_idx in range(n_planes):
            frame_idx = chunk_idx * n_planes + plane_idx
            frame = self._file.read_at(
                self._offsets[frame_idx + 1] - self._offsets[frame_idx],
                self._offsets[frame_idx],
            )
            plane = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            if bits == 1:
                plane = np.unpackbits(plane, count=len(ids))
            ids |= plane.astype(ID_TYPE) << plane_idx * bits
        return ids
