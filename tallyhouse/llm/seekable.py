"""Reader and writer for the Zstandard seekable format: independent frames and a seek table footer.

The table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import io
from struct import calcsize, pack, unpack
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import lengths_to_offsets

# The format's two magic numbers, and the descriptor flag for a seek table with checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

# Header: magic, size. Entry: compressed size, decompressed size, checksum.
# Footer: frame count, descriptor, magic.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a file is truncated or a frame doesn't match its seek table entry."""


class FrameWriter:
    """Appends frames to a file sequentially. Call `finish` to write the seek table."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, data: bytes) -> int:
        """Write `data` as an independent compressed frame and return its index."""
        frame = self._compressor.compress(data)
        self._file.write(frame)
        self._entries.append(pack(_ENTRY, len(frame), len(data), _checksum(data)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._file.write(pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Provides random access to frames by index. Reads only the seek table and requested frames."""

    def __init__(self, file: BinaryIO, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, descriptor, magic = unpack(_FOOTER, self._tail(calcsize(_FOOTER)))
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptBundleError(
                f"{name} doesn't end in a seek table with checksums."
            )
        table = self._tail(n_frames * calcsize(_ENTRY) + calcsize(_FOOTER))
        sizes, _, self._checksums = (
            np.frombuffer(table, "<u4", 3 * n_frames).reshape(-1, 3).T
        )
        self._bounds = lengths_to_offsets(sizes.astype(np.int64)).tolist()
        if self._bounds[-1] + calcsize(_HEADER) + len(table) != file.seek(
            0, io.SEEK_END
        ):
            raise CorruptBundleError(
                f"The seek table of {name} doesn't account for all its bytes."
            )

    def __len__(self) -> int:
        return len(self._checksums)

    def read(self, index: int) -> bytes:
        start, end = self._bounds[index : index + 2]
        self._file.seek(start)
        try:
            data = self._decompressor.decompress(self._file.read(end - start))
        except zstandard.ZstdError as error:
            raise CorruptBundleError(
                f"Frame {index} of {self._name} is damaged: {error}"
            ) from error
        if _checksum(data) != self._checksums[index]:
            raise CorruptBundleError(
                f"Frame {index} of {self._name} is damaged: wrong checksum."
            )
        return data

    def _tail(self, size: int) -> bytes:
        start = self._file.seek(0, io.SEEK_END) - size
        if start < 0:
            raise CorruptBundleError(f"{self._name} is shorter than its seek table.")
        self._file.seek(start)
        return self._file.read(size)


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
