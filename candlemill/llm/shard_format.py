"""The file format for token ids: fixed-size blocks, split into byte planes and compressed with zstandard.

The high bytes of ids vary much less than the low bytes, so each plane is compressed separately.
All numbers are little-endian. The file layout is:

* for each block, its four planes, least significant byte first, as one zstandard frame each
* the chunk index: the start offset of each frame and the end offset of the last, as unsigned 64-bit integers
* the trailer: the number of ids (64 bits), the ids per block (32 bits), and the magic bytes ``CMT1``
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from candlemill.llm.tokens import ID_BYTES

BLOCK_IDS = 65_536

_MAGIC = b"CMT1"
_TRAILER_FORMAT = "<QI4s"


class ShardWriter:
    """Writes token ids to an open file, buffering less than one block."""

    def __init__(self, file: BinaryIO, block_ids: int = BLOCK_IDS):
        self.n_ids = 0
        self._file, self._block_ids = file, block_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._index, self._pending = [0], b""

    def write(self, ids: bytes) -> None:
        """Append ids, given as little-endian unsigned 32-bit integers."""
        self.n_ids += len(ids) // ID_BYTES
        data = memoryview(self._pending + ids)
        block_bytes = self._block_ids * ID_BYTES
        while len(data) >= block_bytes:
            self._write_block(data[:block_bytes])
            data = data[block_bytes:]
        self._pending = bytes(data)

    def finish(self) -> None:
        """Flush any partial block, then write the index and trailer."""
        if self._pending:
            self._write_block(memoryview(self._pending))
        self._file.write(np.array(self._index, "<u8").tobytes())
        self._file.write(
            struct.pack(_TRAILER_FORMAT, self.n_ids, self._block_ids, _MAGIC)
        )

    def _write_block(self, block: memoryview) -> None:
        for plane in np.frombuffer(block, np.uint8).reshape(-1, ID_BYTES).T:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._file.write(frame)
            self._index.append(self._index[-1] + len(frame))


class ShardReader:
    """Reads any range of token ids from an open file, decompressing only the blocks that contain it."""

    def __init__(self, file: BinaryIO):
        trailer_offset = file.seek(0, 2) - struct.calcsize(_TRAILER_FORMAT)
        file.seek(max(trailer_offset, 0))
        trailer = file.read()
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete file of token ids")
        self.n_ids, self._block_ids, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_bytes = 8 * (ID_BYTES * -(-self.n_ids // self._block_ids) + 1)
        file.seek(trailer_offset - index_bytes)
        self._index = np.frombuffer(file.read(index_bytes), "<u8").tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_block = (-1, b"")

    def read(self, start: int, count: int) -> bytes:
        """Read ``count`` ids from position ``start``, as little-endian unsigned 32-bit integers."""
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(
                f"No ids {start} to {start + count} in a file of {self.n_ids}"
            )
        parts = []
        while count:
            block_index, offset = divmod(start, self._block_ids)
            n_read = min(count, self._block_ids - offset)
            parts.append(
                self._block(block_index)[
                    offset * ID_BYTES : (offset + n_read) * ID_BYTES
                ]
            )
            start, count = start + n_read, count - n_read
        return b"".join(parts)

    def _block(self, block_index: int) -> bytes:
        if self._last_block[0] != block_index:
            frame_offsets = self._index[
                block_index * ID_BYTES : (block_index + 1) * ID_BYTES + 1
            ]
            self._file.seek(frame_offsets[0])
            frames = [self._file.read(size) for size in np.diff(frame_offsets).tolist()]
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            self._last_block = (block_index, np.stack(planes, axis=1).tobytes())
        return self._last_block[1]
