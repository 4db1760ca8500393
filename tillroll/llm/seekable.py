"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

A caller-defined label is stored in a skippable frame just before the seek table. Any Zstandard tool decompresses
such a file to the concatenated contents of its frames.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import slice_by_cost, find_runs, lengths_to_offsets

# The format's magic numbers, checksum flag, and binary layouts of the header, seek table entry and footer.
_LABEL_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_SEEK_TABLE_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)
_FOOTER, _FOOTER_BYTES = "<IBI", 9

_READ_BYTES = 2**23


class CorruptFileError(OSError):
    """Raised when a file is malformed or fails an integrity check."""


class FrameWriter:
    """Appends compressed frames to an open file. The file is valid only after `finish` is called."""

    def __init__(self, file: pa.NativeFile, level: int) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, label: bytes) -> None:
        compressed_label = zstandard.ZstdCompressor(write_checksum=True).compress(label)
        self._write(
            struct.pack(_HEADER, _LABEL_MAGIC, len(compressed_label))
            + compressed_label,
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_TABLE_ENTRY_DTYPE).tobytes() + footer
        self._file.write(
            struct.pack(_HEADER, _TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Provides random access to an open file's frames. Corruption raises `CorruptFileError` with the file name."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        self._require(table_end > 0, "it is too short")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        table_start = table_end - num_frames * _SEEK_TABLE_ENTRY_DTYPE.itemsize
        self._require(
            (flags, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC) and table_start > 0,
            "it has no seek table",
        )
        self._entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _SEEK_TABLE_ENTRY_DTYPE
        )
        self._stored = self._entries["stored"].astype(np.int64)
        self._offsets = lengths_to_offsets(self._stored)
        self._require(
            self._stored.sum() + _HEADER_BYTES == table_start,
            "its seek table doesn't fit its length",
        )

    @property
    def sizes(self) -> np.ndarray:
        """The uncompressed size of each frame in bytes, read from the seek table."""
        return self._entries["size"][:-1].astype(np.int64)

    def label(self) -> bytes:
        return self._decompress(
            self._file.read_at(self._stored[-1], self._offsets[-1])[_HEADER_BYTES:],
            "its label",
        )

    def frames(self, indices: Sequence[int]) -> Iterator[bytes]:
        """Yield the checksum-verified contents of these frames. Adjacent reads are coalesced; no other frame is read."""
        indices = np.asarray(indices, np.int64)
        for start, length in zip(*find_runs(indices - np.arange(len(indices)))):
            contiguous_indices = indices[start : start + length]
            for chunk in slice_by_cost(self._stored[contiguous_indices], _READ_BYTES):
                yield from self._neighbouring_frames(contiguous_indices[chunk])

    def _neighbouring_frames(self, indices: np.ndarray) -> Iterator[bytes]:
        reader = pa.BufferReader(
            self._file.read_at(self._stored[indices].sum(), self._offsets[indices[0]])
        )
        for index, (compressed_size, size, checksum) in zip(
            indices, self._entries[indices].tolist()
        ):
            content = self._decompress(reader.read(compressed_size), f"frame {index}")
            self._require(
                (len(content), _checksum(content)) == (size, checksum),
                f"frame {index} fails its checksum",
            )
            yield content

    def _decompress(self, frame: bytes, description: str) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"{self._name} is damaged: {description} can't be decompressed"
            ) from error

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name} is damaged: {message}")


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
