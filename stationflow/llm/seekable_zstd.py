"""The Zstandard seekable format: independent frames and a trailing table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from stationflow.llm.batches import lengths_to_offsets

# Constants and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink, self._entries = sink, []
        self._compressor = zstandard.ZstdCompressor(level=level)

    @property
    def n_frames(self) -> int:
        return len(self._entries)

    def add_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )

    def finish(self) -> None:
        footer = struct.pack(_FOOTER, self.n_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._sink.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames from a seekable file. Raises ``OSError`` on corrupt data."""

    def __init__(self, source: BinaryIO):
        self._source = source
        table_end = source.seek(0, 2) - struct.calcsize(_FOOTER)
        footer = self._read(table_end, struct.calcsize(_FOOTER))
        self.n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or not flags & _HAS_CHECKSUMS:
            raise OSError("the file does not end in a seek table with checksums")
        table_size = self.n_frames * struct.calcsize(_ENTRY)
        table = self._read(table_end - table_size, table_size)
        self._entries = np.frombuffer(table, "<u4").reshape(-1, 3)
        self._offsets = lengths_to_offsets(self._entries[:, 0])

    def frame(self, index: int) -> bytes:
        compressed_size, size, checksum = self._entries[index].tolist()
        try:
            content = zstandard.decompress(
                self._read(int(self._offsets[index]), compressed_size)
            )
        except zstandard.ZstdError as error:
            raise OSError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise OSError(f"frame {index} does not match its checksum")
        return content

    def _read(self, position: int, size: int) -> bytes:
        if position < 0:
            raise OSError("the file is too short for its seek table")
        self._source.seek(position)
        return self._source.read(size)
