"""Decode batches of BAM records into Arrow columns, following the public SAM/BAM format specification.

Decoding is vectorized per field across all records. A malformed record raises ValueError or LookupError.
"""

import binascii
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Format constants: a record's fixed-length fields, CIGAR operation and base codes, and numeric tag types.
FIXED_FIELDS = np.dtype(
    [
        ("contig", "<i4"),
        ("pos", "<i4"),
        ("name_bytes", "u1"),
        ("mapq", "u1"),
        ("index_bin", "<u2"),
        ("n_operations", "<u2"),
        ("flag", "<u2"),
        ("n_bases", "<u4"),
        ("mate_contig", "<i4"),
        ("mate_pos", "<i4"),
        ("tlen", "<i4"),
    ]
)
CIGAR_OPERATIONS = "MIDNSHP=X"
BASE_CODES = b"=ACMGRSVTWYHKDBN"
NUMBER_TYPES = {
    "c": "i1",
    "C": "u1",
    "s": "<i2",
    "S": "<u2",
    "i": "<i4",
    "I": "<u4",
    "f": "<f4",
}
ABSENT_QUALITY = 0xFF

_HEX_TO_BASE = bytes.maketrans(b"0123456789abcdef", BASE_CODES)
_QUALITY_TO_TEXT = bytes((quality + 33) % 256 for quality in range(256))


def decode_records(
    records: Sequence[bytes], contigs: Sequence[str]
) -> dict[str, pa.Array | np.ndarray]:
    """Decode records into the eleven mandatory SAM fields and a list of SAM-formatted tags."""
    content = b"".join(records)
    sizes = np.fromiter(map(len, records), np.int64)
    ends = sizes.cumsum()
    packed = _read_numbers(content, ends - sizes, FIXED_FIELDS)
    fixed_fields = {name: packed[name].astype(np.int64) for name in FIXED_FIELDS.names}
    contig = fixed_fields["contig"]
    mate_contig = fixed_fields["mate_contig"]
    n_bases = fixed_fields["n_bases"]

    name_offsets = ends - sizes + FIXED_FIELDS.itemsize
    cigar_offsets = name_offsets + fixed_fields["name_bytes"]
    seq_offsets = cigar_offsets + 4 * fixed_fields["n_operations"]
    qual_offsets = seq_offsets + (n_bases + 1) // 2
    tag_offsets = qual_offsets + n_bases
    if (tag_offsets > ends).any() or _read_numbers(
        content, cigar_offsets - 1, "u1"
    ).any():
        raise ValueError("a record's fields don't fit it")

    contig_names = pa.array(["*", *contigs])
    is_qual_missing = (
        _read_numbers(content, np.minimum(qual_offsets, ends - 1), "u1")
        == ABSENT_QUALITY
    )
    return {
        "qname": _slice_strings(content, name_offsets, cigar_offsets - 1),
        "flag": fixed_fields["flag"],
        "rname": contig_names.take(contig + 1),
        "pos": fixed_fields["pos"] + 1,
        "mapq": fixed_fields["mapq"],
        "cigar": _fill_empty_with_asterisk(
            _decode_cigars(content, cigar_offsets, fixed_fields["n_operations"])
        ),
        "rnext": pc.if_else(
            (mate_contig == contig) & (contig >= 0),
            "=",
            contig_names.take(mate_contig + 1),
        ),
        "pnext": fixed_fields["mate_pos"] + 1,
        "tlen": fixed_fields["tlen"],
        "seq": _fill_empty_with_asterisk(_decode_bases(content, seq_offsets, n_bases)),
        "qual": _fill_empty_with_asterisk(
            _decode_qualities(
                content, qual_offsets, np.where(is_qual_missing, 0, n_bases)
            )
        ),
        "tags": _decode_tags(content, tag_offsets, ends),
    }


def _decode_cigars(content: bytes, offsets: np.ndarray, counts: np.ndarray) -> pa.Array:
    op_indices = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    codes = _read_numbers(content, np.repeat(offsets, counts) + 4 * op_indices, "<u4")
    ops = pc.binary_join_element_wise(
        _format_numbers(codes >> 4),
        pa.array(list(CIGAR_OPERATIONS)).take(codes & 15),
        "",
    )
    return pc.binary_join(_build_list_array(ops, counts), "")


def _decode_bases(content: bytes, offsets: np.ndarray, counts: np.ndarray) -> pa.Array:
    packed, starts = _concat_slices(content, offsets, (counts + 1) // 2)
    return _slice_strings(
        binascii.hexlify(packed).translate(_HEX_TO_BASE),
        2 * starts,
        2 * starts + counts,
    )


def _decode_qualities(
    content: bytes, offsets: np.ndarray, counts: np.ndarray
) -> pa.Array:
    scores, starts = _concat_slices(content, offsets, counts)
    return _slice_strings(scores.translate(_QUALITY_TO_TEXT), starts, starts + counts)


def _decode_tags(content: bytes, offsets: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Decode each record's tag list. Each pass decodes the next tag of every pending record, grouped by type."""
    terminators = np.flatnonzero(np.frombuffer(content, np.uint8) == 0)
    offsets = offsets.copy()
    index_arrays = [np.arange(0)]
    tags = [pa.array([], pa.string())]
    while len(pending := np.flatnonzero(offsets < ends)):
        type_codes = _read_numbers(content, offsets[pending] + 2, "u1")
        for type_code in map(chr, np.unique(type_codes)):
            record_indices = pending[type_codes == ord(type_code)]
            names = _slice_strings(
                content, offsets[record_indices], offsets[record_indices] + 2
            )
            values, offsets[record_indices] = _decode_tag_values(
                content, offsets[record_indices] + 3, type_code, terminators
            )
            tags.append(
                pc.binary_join_element_wise(
                    names, values, ":i:" if type_code in "cCsSI" else f":{type_code}:"
                )
            )
            index_arrays.append(record_indices)
    if (offsets > ends).any():
        raise ValueError("a tag runs past its record")
    record_indices = np.concatenate(index_arrays)
    return _build_list_array(
        pa.concat_arrays(tags).take(record_indices.argsort(kind="stable")),
        np.bincount(record_indices, minlength=len(offsets)),
    )


def _decode_tag_values(
    content: bytes, offsets: np.ndarray, type_code: str, terminators: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Decode tag values of one type as strings, and return them with their end offsets."""
    if type_code in "ZH":
        ends = terminators[terminators.searchsorted(offsets)]
        return _slice_strings(content, offsets, ends), ends + 1
    if type_code == "A":
        return _slice_strings(content, offsets, offsets + 1), offsets + 1
    if type_code == "B":
        strings, ends = zip(
            *(_decode_numeric_array(content, start) for start in offsets.tolist()),
            strict=True,
        )
        return pa.array(strings), np.array(ends)
    numbers = _read_numbers(content, offsets, NUMBER_TYPES[type_code])
    return _format_numbers(numbers), offsets + numbers.itemsize


def _decode_numeric_array(content: bytes, offset: int) -> tuple[str, int]:
    type_code = chr(content[offset])
    count = int.from_bytes(content[offset + 1 : offset + 5], "little")
    numbers = np.frombuffer(content, NUMBER_TYPES[type_code], count, offset + 5)
    return (
        ",".join([type_code, *_format_numbers(numbers).to_pylist()]),
        offset + 5 + numbers.nbytes,
    )


def _read_numbers(
    content: bytes, offsets: np.ndarray, dtype: np.dtype | str
) -> np.ndarray:
    """Read one `dtype` value at each byte offset. Offsets may be unaligned."""
    n_positions = len(content) - np.dtype(dtype).itemsize + 1
    return np.ndarray(n_positions, dtype, content, strides=1)[offsets]


def _slice_binary(content: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract ordered, non-overlapping slices by viewing slices and gaps as one array and taking every other value."""
    bounds = np.column_stack([starts, ends]).ravel()
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (bounds, content))],
    )
    segments.validate(full=True)
    return segments.take(np.arange(0, len(bounds), 2))


def _slice_strings(content: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return _slice_binary(content, starts, ends).cast(pa.string())


def _concat_slices(
    content: bytes, offsets: np.ndarray, sizes: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Concatenate slices into a contiguous buffer, and return it with each slice's new start offset."""
    return (
        _slice_binary(content, offsets, offsets + sizes).buffers()[2].to_pybytes(),
        sizes.cumsum() - sizes,
    )


def _format_numbers(numbers: np.ndarray) -> pa.Array:
    return pa.array(
        np.char.mod("%g", numbers) if numbers.dtype.kind == "f" else numbers
    ).cast(pa.string())


def _build_list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()).astype(np.int32), values
    )


def _fill_empty_with_asterisk(strings: pa.Array) -> pa.Array:
    return pc.ascii_lpad(strings, 1, "*")
