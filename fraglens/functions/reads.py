"""Predicates and coordinate expressions for alignment records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    lit,
    regexp_extract,
    shiftright,
    substr,
    when,
)

# Bits of the SAM flag field.
PROPER_PAIR = 0x2
UNMAPPED = 0x4
REVERSE = 0x10
FIRST_READ = 0x40
SECOND_READ = 0x80
SECONDARY = 0x100
QC_FAIL = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800

# Position bin width in bases, and the length of chromosome 21 in the hg38 assembly.
BIN_WIDTH = 1_000_000
CHR21_LENGTH = 46_709_983

PHRED_OFFSET = 33


def has_flag(mask: int) -> Column:
    """Return true if any bit in `mask` is set in the record's flag."""
    return col("flag").bitwiseAND(mask) != 0


def is_proper_pair() -> Column:
    return has_flag(PROPER_PAIR)


def is_fragment() -> Column:
    """Return true for the leftmost mate of a proper pair, so that one record represents each fragment."""
    return is_proper_pair() & (col("tlen") > 0)


def is_fragment_end() -> Column:
    """Return true for either mate of a proper pair with a known template length."""
    return is_proper_pair() & (col("tlen") != 0)


def mate_side() -> Column:
    """Return 'start' for the leftmost mate and 'end' for the rightmost mate."""
    return when(col("tlen") > 0, "start").otherwise("end")


def is_from_forward_strand() -> Column:
    """Return whether read 1 of the pair is on the forward strand, or null if the flag's read number is ambiguous."""
    is_first = has_flag(FIRST_READ)
    return when(is_first != has_flag(SECOND_READ), is_first != has_flag(REVERSE))


def fragment_midpoint() -> Column:
    return col("pos") + shiftright("tlen", 1)


def position_bin(position: Column | str, width: int = BIN_WIDTH) -> Column:
    """Return the bin index: `position` divided by `width`, rounded toward zero."""
    return call_function("div", position, lit(width))


def contig_third(position: Column, length: Column | int = CHR21_LENGTH) -> Column:
    """Return which third (1 to 3) of a contig contains `position`. Positions past the end map to 3."""
    return (
        when(position < length / 3, 1).when(position < 2 * length / 3, 2).otherwise(3)
    )


def tag_value(prefix: str) -> Column:
    """Return the value after `prefix` in the record's first matching tag, or null if no tag matches."""
    first_match = get(F.filter("tags", lambda tag: tag.startswith(prefix)), 0)
    return substr(first_match, lit(len(prefix) + 1))


def high_quality_prefix_length(min_quality: int) -> Column:
    """Count the consecutive leading bases with at least `min_quality`, or return 0 if quality scores are missing."""
    prefix = regexp_extract(
        "qual", rf"\A[^\x00-\x{PHRED_OFFSET + min_quality - 1:02x}]*+", 0
    )
    return when(col("qual") == "*", 0).otherwise(F.length(prefix))
