"""General-purpose column expression helpers."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    from_json,
    left,
    lit,
    sequence,
    try_divide,
    when,
)

ZERO_TOLERANCE = 1e-9
CHUNK_LENGTH = 1_024


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0 to remove floating-point rounding error."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sent to the JVM in one call rather than element by element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def double_array(expressions: Iterable[str]) -> Column:
    """Build an array of doubles from zero or more SQL expressions."""
    elements = ", ".join(f"double({expression})" for expression in expressions)
    return expr(f"array({elements})") if elements else array().cast("array<double>")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` to block predicate pushdown, which would recompute it for each reference in a later filter."""
    return explode(array(value))


def explode_chunk_offsets(length: Column) -> Column:
    """Generate one row per chunk of a non-empty string, containing the chunk's 0-based start offset.

    `substring` scans from the start of the string, so chunking keeps per-position operations on long strings cheap.
    """
    return explode(sequence(lit(0), length - 1, lit(CHUNK_LENGTH)))


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove `suffix` from `text`, which is assumed to end with it."""
    return left(text, F.length(text) - len(suffix))
