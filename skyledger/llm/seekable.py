"""Read and write the Zstandard seekable format: independent frames, then a seek table in a skippable frame."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


@dataclass(frozen=True)
class Frame:
    offset: int
    compressed_size: int
    size: int
    checksum: int


class SeekableWriter:
    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self.frames: list[Frame] = []
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        compressed = self._compressor.compress(content)
        self.frames.append(
            Frame(
                self._stream.tell(), len(compressed), len(content), _checksum(content)
            )
        )
        self._stream.write(compressed)
        return len(self.frames) - 1

    def add_seek_table(self) -> None:
        entries = (
            struct.pack(_ENTRY, frame.compressed_size, frame.size, frame.checksum)
            for frame in self.frames
        )
        table = b"".join(entries) + struct.pack(
            _FOOTER, len(self.frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Loads the seek table from the end of ``file``, then reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = max(file.size() - struct.calcsize(_FOOTER), 0)
        footer = file.read_at(struct.calcsize(_FOOTER), footer_offset).rjust(
            struct.calcsize(_FOOTER), b"\0"
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = num_frames * struct.calcsize(_ENTRY)
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_size > footer_offset:
            raise ValueError("the file does not end in a seek table with checksums")
        self.frames: list[Frame] = []
        offset = 0
        for entry in struct.iter_unpack(
            _ENTRY, file.read_at(table_size, footer_offset - table_size)
        ):
            self.frames.append(Frame(offset, *entry))
            offset += self.frames[-1].compressed_size
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read_frame(self, index: int) -> bytes:
        frame = self.frames[index]
        content = self._decompressor.decompress(
            self._file.read_at(frame.compressed_size, frame.offset), frame.size
        )
        if (len(content), _checksum(content)) != (frame.size, frame.checksum):
            raise ValueError(f"frame {index} does not match the seek table")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
