"""Locate the records in a byte range of a BAM file, following the public SAM/BAM format specification.

A BAM file is a series of independently compressed (BGZF) blocks, and records can span block boundaries. Positions
are virtual offsets: the block's file offset, shifted left by 16 bits, plus the offset in its decompressed content.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from fraglens.sources.bam_records import FIXED_FIELDS

# Format constants: magic bytes for blocks and BAM content, and the empty block that marks the end of a file.
BLOCK_MAGIC = b"\x1f\x8b\x08\x04"
BLOCK_SIZE_FIELD = b"BC\x02\x00"
CONTENT_MAGIC = b"BAM\x01"
END_OF_FILE_BLOCK = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)
MAX_BLOCK_BYTES = 65_536

DECODING_ERRORS = (ValueError, LookupError, struct.error, zlib.error)


class BamReader:
    """Random-access record reader that keeps one block in memory. Raises a decoding error on corrupt input."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        if (
            self._raw(max(size - len(END_OF_FILE_BLOCK), 0), len(END_OF_FILE_BLOCK))
            != END_OF_FILE_BLOCK
        ):
            raise ValueError("no end-of-file block")
        self._load_block(0)
        if self._read(len(CONTENT_MAGIC)) != CONTENT_MAGIC:
            raise ValueError("no BAM header")
        self._read_sized()
        self.contigs = []
        for _ in range(self._read_count()):
            self.contigs.append(_decode_null_terminated(self._read_sized()))
            self._read_count()

    def tell(self) -> int:
        """Return the virtual offset of the next byte."""
        while self._within == len(self._content) and self._block < self._size:
            self._load_block(self._next_block)
        return self._block << 16 | self._within

    def guess_record(self, file_offset: int) -> int:
        """Return the virtual offset of the first plausible record in a block at or after `file_offset`.

        The format has no record markers, so the caller must verify the offset unless it directly follows the header.
        """
        if self.tell() >= file_offset << 16:
            return self.tell()
        self._find_block(file_offset)
        while (
            virtual_offset := self.tell()
        ) < self._size << 16 and not self._at_record():
            self._seek(virtual_offset)
            self._within += 1
        return virtual_offset

    def records(
        self, virtual_offset: int, end_file_offset: int
    ) -> Iterator[list[bytes]]:
        """Starting at `virtual_offset`, yield the raw records that begin in each block before `end_file_offset`."""
        self._seek(virtual_offset)
        while self.tell() < end_file_offset << 16:
            content = self._content
            offset = self._within
            records = []
            while offset + 4 <= len(content) and (
                end := offset + 4 + struct.unpack_from("<I", content, offset)[0]
            ) <= len(content):
                records.append(content[offset + 4 : end])
                offset = end
            self._within = offset
            if offset < len(content):
                records.append(self._read_sized())
            yield records

    def _seek(self, virtual_offset: int) -> None:
        if virtual_offset >> 16 != self._block:
            self._load_block(virtual_offset >> 16)
        self._within = virtual_offset & 0xFFFF

    def _raw(self, offset: int, n_bytes: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(n_bytes)

    def _load_block(self, offset: int) -> None:
        content, n_bytes = b"", 0
        if offset < self._size:
            magic, extra_bytes = struct.unpack("<4s6xH", self._raw(offset, 12))
            if magic != BLOCK_MAGIC:
                raise ValueError("no block header")
            extra = self._file.read(extra_bytes)
            n_bytes = (
                struct.unpack_from(
                    "<H", extra, extra.index(BLOCK_SIZE_FIELD) + len(BLOCK_SIZE_FIELD)
                )[0]
                + 1
            )
            # Decompressing the block as a gzip member verifies its checksum and length.
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            content = decompressor.decompress(self._raw(offset, n_bytes))
            if (
                not decompressor.eof
                or decompressor.unused_data
                or len(content) > MAX_BLOCK_BYTES
            ):
                raise ValueError("block does not have its declared size")
        self._block, self._next_block, self._content, self._within = (
            offset,
            offset + n_bytes,
            content,
            0,
        )

    def _find_block(self, offset: int) -> None:
        buffer = self._raw(offset, MAX_BLOCK_BYTES + len(BLOCK_MAGIC))
        magic_offset = -1
        while (magic_offset := buffer.find(BLOCK_MAGIC, magic_offset + 1)) >= 0:
            try:
                return self._load_block(offset + magic_offset)
            except DECODING_ERRORS:
                continue
        return self._load_block(self._size)

    def _at_record(self) -> bool:
        """Check whether the next bytes look like a record's fixed-length fields and name. Advances the reader."""
        try:
            n_bytes = self._read_count()
            fixed_fields = np.frombuffer(
                self._read(FIXED_FIELDS.itemsize), FIXED_FIELDS
            )
            (
                contig,
                pos,
                name_bytes,
                _,
                _,
                n_operations,
                _,
                n_bases,
                mate_contig,
                mate_pos,
                _,
            ) = fixed_fields.item()
            tag_bytes = n_bytes - (
                fixed_fields.nbytes
                + name_bytes
                + 4 * n_operations
                + (3 * n_bases + 1) // 2
            )
            has_valid_coords = (
                max(contig, mate_contig) < len(self.contigs)
                and min(contig, mate_contig, pos, mate_pos) >= -1
            )
            has_valid_sizes = (
                name_bytes > 1 and 0 <= tag_bytes < MAX_BLOCK_BYTES + 16 * n_bases
            )
            return (
                has_valid_coords
                and has_valid_sizes
                and _decode_null_terminated(self._read(name_bytes)).isprintable()
            )
        except DECODING_ERRORS:
            return False

    def _read(self, n_bytes: int) -> bytes:
        chunks = []
        while self._within + n_bytes > len(self._content):
            if self._block >= self._size:
                raise ValueError("file ends within a header or record")
            chunks.append(self._content[self._within :])
            n_bytes -= len(chunks[-1])
            self._load_block(self._next_block)
        chunks.append(self._content[self._within : self._within + n_bytes])
        self._within += n_bytes
        return b"".join(chunks)

    def _read_count(self) -> int:
        return int.from_bytes(self._read(4), "little")

    def _read_sized(self) -> bytes:
        return self._read(self._read_count())


def _decode_null_terminated(data: bytes) -> str:
    if not data.endswith(b"\0"):
        raise ValueError("name is not terminated")
    return data[:-1].decode()
