"""CIGAR parsing to map read bases to reference positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    contains,
    left,
    lit,
    regexp_extract_all,
    right,
    struct,
    when,
)

# CIGAR operations, grouped by whether they consume the read, the reference or both.
ALIGNMENT_MATCH_OPS = "M=X"
READ_CONSUMING_OPS = "M=XIS"
REFERENCE_CONSUMING_OPS = "M=XDN"

_VALID_CIGAR_PATTERN = r"\A(?:0*+[1-9][0-9]{0,14}+[MIDNSHP=X])++\z"


def aligned_blocks(cigar: Column, read_length: Column) -> Column:
    """Return the ungapped blocks of an alignment as an array of (read_offset, genome_offset, length).

    Offsets are 0-based. Returns null if `cigar` is malformed or doesn't consume exactly `read_length` bases.
    """
    zero = lit(0).cast("long")
    single_block = array(_block(zero, zero, read_length.cast("long")))
    parsed_blocks = aggregate(
        regexp_extract_all(cigar, lit("[0-9]+[^0-9]"), 0),
        _make_cursor(zero, zero, F.slice(single_block, 1, 0)),
        _advance_cursor,
        lambda cursor: when(cursor["read_offset"] == read_length, cursor["blocks"]),
    )
    # Fast path: most reads align without gaps and need no parsing.
    return when(
        cigar == concat(read_length.cast("string"), lit("M")), single_block
    ).when(cigar.rlike(_VALID_CIGAR_PATTERN), parsed_blocks)


def _advance_cursor(cursor: Column, step: Column) -> Column:
    operation = right(step, lit(1))
    length = left(step, F.length(step) - 1).cast("long")
    read_offset = cursor["read_offset"]
    genome_offset = cursor["genome_offset"]
    blocks = cursor["blocks"]

    def is_one_of(operations: str) -> Column:
        return contains(lit(operations), operation)

    extended_blocks = array_append(blocks, _block(read_offset, genome_offset, length))
    return _make_cursor(
        read_offset + when(is_one_of(READ_CONSUMING_OPS), length).otherwise(0),
        genome_offset + when(is_one_of(REFERENCE_CONSUMING_OPS), length).otherwise(0),
        when(is_one_of(ALIGNMENT_MATCH_OPS), extended_blocks).otherwise(blocks),
    )


def _block(read_offset: Column, genome_offset: Column, length: Column) -> Column:
    return struct(
        read_offset.alias("read_offset"),
        genome_offset.alias("genome_offset"),
        length.alias("length"),
    )


def _make_cursor(read_offset: Column, genome_offset: Column, blocks: Column) -> Column:
    return struct(
        read_offset.alias("read_offset"),
        genome_offset.alias("genome_offset"),
        blocks.alias("blocks"),
    )
