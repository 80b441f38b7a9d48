"""Column functions that process full texts in small blocks of rows, keeping memory use independent of batch size."""

import unicodedata
from collections.abc import Callable, Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from fraglens.llm.arrays import RaggedArray, lengths_to_offsets

BLOCK_SIZE = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
MAX_BMP_CODE_POINT = 0xFFFF


class CharClass(IntEnum):
    """Character classes. `LOWER` includes combining marks and letters from caseless scripts."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    SPACE = 3
    SYMBOL = 4


def _classify_character(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CharClass.UPPER if category == "Lu" else CharClass.LOWER
    if category[0] == "N":
        return CharClass.DIGIT
    return CharClass.SPACE if character.isspace() else CharClass.SYMBOL


CHAR_CLASS_TABLE = np.array(
    [_classify_character(chr(code)) for code in range(MAX_BMP_CODE_POINT + 1)], np.uint8
)
LOWER_CASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(MAX_BMP_CODE_POINT + 1)], np.uint16
)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def blocks(offsets: np.ndarray, block_size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about `block_size` elements. Oversized rows are never split."""
    start, n_rows = 0, len(offsets) - 1
    while start < n_rows:
        stop = min(int(np.searchsorted(offsets, offsets[start] + block_size)), n_rows)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    kernel: Callable[[RaggedArray], pa.Array],
    result_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply `kernel`, which maps a block of UTF-8 texts to one value per text. Nulls are treated as empty.

    A task holds several off-heap copies of each Arrow batch, so this sets a small batch size unless the session
    already has one configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_batch(batch: pa.Array) -> Iterator[pa.Array]:
        for row_slice in blocks(RaggedArray.from_binary(batch).offsets, block_size):
            yield kernel(RaggedArray.from_binary(batch[row_slice]))

    return map_batches(to_utf8_bytes(text), process_batch, result_type)


def map_batches(
    column: Column | str,
    batch_fn: Callable[[pa.Array], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF. It takes one batch and yields the results in chunks."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from batch_fn(batch)

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it in every filter on its result.
    return arrow_udf(run, result_type).asNondeterministic()(column)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decode_texts(texts: RaggedArray) -> list[str]:
    """Decode UTF-8 texts, replacing invalid bytes with U+FFFD."""
    return [str(texts[row].data, "utf-8", "replace") for row in range(len(texts))]


def to_char_codes(texts: RaggedArray) -> RaggedArray:
    """Return 16-bit code points for indexing `CHAR_CLASS_TABLE` and `LOWER_CASE_TABLE`, clamped to U+FFFF (a symbol)."""
    decoded = decode_texts(texts)
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        np.minimum(codes, MAX_BMP_CODE_POINT).astype(np.uint16),
        lengths_to_offsets(list(map(len, decoded))),
    )


def is_any_of(codes: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the codes that match any of a small set of `characters`."""
    return np.logical_or.reduce([codes == ord(character) for character in characters])
