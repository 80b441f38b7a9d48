"""BAM encoder for round-trip tests, based on the public format specification."""

import re
import struct
import zlib
from collections.abc import Iterable

CONTIGS = ["chr20", "chr21"]

_INTEGER_TYPES = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I"}


def encode_bam(records: Iterable[dict], block_bytes: int = 60_000) -> bytes:
    return compress_bgzf(header() + b"".join(map(encode_record, records)), block_bytes)


def compress_bgzf(content: bytes, block_bytes: int = 60_000) -> bytes:
    """Compress `content` into BGZF blocks, ignoring record boundaries, and append the empty EOF block."""
    chunks = [
        content[start : start + block_bytes]
        for start in range(0, len(content), block_bytes)
    ]
    return b"".join(map(_block, [*chunks, b""]))


def header() -> bytes:
    contigs = [
        _add_length_prefix(f"{name}\0".encode()) + struct.pack("<i", 50_000_000)
        for name in CONTIGS
    ]
    return b"".join(
        [
            b"BAM\1",
            _add_length_prefix(b"@HD\tVN:1.6\n"),
            struct.pack("<i", len(CONTIGS)),
            *contigs,
        ]
    )


def encode_record(record: dict) -> bytes:
    name = f"{record['qname']}\0".encode()
    bases = record["seq"].strip("*")
    cigar_ops = [
        int(length) << 4 | "MIDNSHP=X".index(op)
        for length, op in re.findall(r"(\d+)(\D)", record["cigar"])
    ]
    mate_contig = record["rname"] if record["rnext"] == "=" else record["rnext"]
    read_fields = struct.pack(
        "<iiBB",
        _get_contig_index(record["rname"]),
        record["pos"] - 1,
        len(name),
        record["mapq"],
    )
    sizes = struct.pack("<HHHI", 0, len(cigar_ops), record["flag"], len(bases))
    mate_fields = struct.pack(
        "<iii", _get_contig_index(mate_contig), record["pnext"] - 1, record["tlen"]
    )
    seq_hex = bases.translate(
        str.maketrans("=ACMGRSVTWYHKDBN", "0123456789abcdef")
    ) + "0" * (len(bases) % 2)
    qualities = (
        b"\xff" * len(bases)
        if record["qual"] == "*"
        else bytes(ord(char) - 33 for char in record["qual"])
    )
    parts = [
        read_fields,
        sizes,
        mate_fields,
        name,
        struct.pack(f"<{len(cigar_ops)}I", *cigar_ops),
        bytes.fromhex(seq_hex),
        qualities,
    ]
    return _add_length_prefix(b"".join([*parts, *map(_encode_tag, record["tags"])]))


def _encode_tag(tag: str) -> bytes:
    name, tag_type, value = tag.split(":", 2)
    if tag_type == "i":
        for type_code, fmt in _INTEGER_TYPES.items():
            try:
                return f"{name}{type_code}".encode() + struct.pack(
                    f"<{fmt}", int(value)
                )
            except struct.error:
                continue
    if tag_type == "f":
        return f"{name}f".encode() + struct.pack("<f", float(value))
    if tag_type == "B":
        type_code, *numbers = value.split(",")
        fmt = f"<I{len(numbers)}{_INTEGER_TYPES.get(type_code, 'f')}"
        values = map(float if type_code == "f" else int, numbers)
        return f"{name}B{type_code}".encode() + struct.pack(fmt, len(numbers), *values)
    return f"{name}{tag_type}{value}".encode() + (b"" if tag_type == "A" else b"\0")


def _block(chunk: bytes) -> bytes:
    compressed = zlib.compress(chunk, wbits=-15)
    block_header = struct.pack(
        "<4BI2BH2sHH", 31, 139, 8, 4, 0, 0, 255, 6, b"BC", 2, len(compressed) + 25
    )
    return block_header + compressed + struct.pack("<II", zlib.crc32(chunk), len(chunk))


def _get_contig_index(name: str) -> int:
    return -1 if name == "*" else CONTIGS.index(name)


def _add_length_prefix(content: bytes) -> bytes:
    return struct.pack("<i", len(content)) + content
