"""Pack documents into training sequences with power-of-two lengths.

Each document is split into as many maximum-length chunks as fit, and the remainder is split by the binary
decomposition of its length. Each chunk is a separate sequence, so there is no padding and no sequence crosses a
document boundary. Sequences of equal length form a bucket, from which a trainer samples its batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    expr,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from fraglens.llm.numbering import with_row_numbers
from fraglens.llm.word_tokens import ID_TYPE, token_ids
from fraglens.workspace import stage_table

MAX_LENGTH = 2048
END_OF_DOCUMENT_ID = 1


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_LENGTH,
    end_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Build training sequences with their `token_ids` by applying `split_documents`, then `bucket_pieces`."""
    return bucket_pieces(
        split_documents(documents, tokenizer_path, max_length, end_token_id)
    )


def split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_LENGTH,
    end_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each full `text`, append `end_token_id`, and split the tokens into chunks, longest first.

    Returns one row per chunk with `doc_id`, `start` (the token offset in the document), `length`, `doc_tokens` and
    `token_ids` (little-endian uint32). A null or empty text gives one chunk containing only `end_token_id`. Every
    row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The greatest length must be a power of two, not {max_length}"
        )
    byte_width = ID_TYPE.itemsize
    ids = concat(
        token_ids(documents.sparkSession, "text", tokenizer_path),
        lit(end_token_id.to_bytes(byte_width, "little")),
    )
    chunk_tokens = substring(
        "ids",
        (col("start") * byte_width + 1).cast("int"),
        (col("length") * byte_width).cast("int"),
    )
    return (
        documents.select("doc_id", ids.alias("ids"))
        .withColumn("doc_tokens", expr(f"octet_length(ids) div {byte_width}"))
        .select("*", inline(_power_of_two_pieces(col("doc_tokens"), max_length)))
        .select(
            "doc_id", "start", "length", "doc_tokens", chunk_tokens.alias("token_ids")
        )
    )


def _power_of_two_pieces(n_tokens: Column, max_length: int) -> Column:
    """Return each chunk's `start` and `length`. A remainder chunk starts at the value of the higher bits of `n_tokens`."""

    def make_chunk(start: Column, length: Column) -> Column:
        return struct(
            start.cast("bigint").alias("start"), length.cast("bigint").alias("length")
        )

    starts = F.filter(
        sequence(lit(0), n_tokens, lit(max_length)),
        lambda start: start + max_length <= n_tokens,
    )
    powers = lit(
        [max_length >> shift for shift in range(1, max_length.bit_length())]
    ).cast("array<bigint>")
    remainder_lengths = F.filter(powers, lambda power: n_tokens.bitwiseAND(power) != 0)
    return concat(
        transform(starts, lambda start: make_chunk(start, lit(max_length))),
        transform(
            remainder_lengths,
            lambda power: make_chunk(n_tokens - n_tokens % (2 * power), power),
        ),
    )


def bucket_pieces(chunks: DataFrame) -> DataFrame:
    """Add each chunk's `bucket` (log2 of its length), `sequence_id`, and `offset` within the sequence (always 0).

    Sequence ids are consecutive from 0, ordered by bucket and shuffled within each bucket, so an id range gives a
    batch of equal-length sequences from unrelated documents. Duplicate chunks get consecutive ids. Extra columns
    are preserved unless they have one of these three names. Empty input gives empty output.
    """
    bucketed_df = stage_table(chunks).withColumn("bucket", bit_count(col("length") - 1))
    numbered_df = with_row_numbers(
        bucketed_df, "sequence_id", ["doc_id", "start"], section=col("bucket")
    )
    return numbered_df.withColumn("offset", lit(0).cast("bigint"))


def write_buckets(sequences: DataFrame, output_path: str) -> None:
    """Write sequences as Parquet partitioned by `bucket`. `output_path` must not already exist."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.partitionBy(
        "bucket"
    ).parquet(output_path)
