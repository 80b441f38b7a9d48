"""SAM readers: parse numbered lines into typed records, rejected lines and declared contig lengths."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from fraglens.functions.reads import position_bin
from fraglens.functions.scalars import with_pushdown_barrier, remove_suffix
from fraglens.operators.joins import join_dimension
from fraglens.sources.storage import is_parquet, source_file_name
from fraglens.sources.tables import RECORD_FIELDS, read_with_schema
from fraglens.workspace import get_core_count, materialize, create_isolated_session

SAM_EXTENSION = ".sam"
# Suffix that upstream processing appends to the sample ID in file names.
PROCESSING_SUFFIX = ".deduplicated.sorted_ds10mill_chr21"
# Large files are partitioned into chunks of this many lines, each processed by a single task.
LINES_PER_CHUNK = 1_000_000

_MANDATORY_FIELDS = [name for name in RECORD_FIELDS if name != "tags"]
_INTEGER_FIELDS = [
    name for name in _MANDATORY_FIELDS if RECORD_FIELDS[name] != "string"
]
# Fast path: lines matching this prefix need no further validation, as nine digits always fit in 32 bits.
_WELL_FORMED_RECORD_PATTERN = r"\A" + "".join(
    r"-?[0-9]{1,9}\t" if name in _INTEGER_FIELDS else r"[^\t]*+\t"
    for name in _MANDATORY_FIELDS[:-1]
)


def extract_sample_id(suffix: str) -> Column:
    """Extract the sample ID from a `file_name` that ends with `suffix`."""
    return replace(remove_suffix(col("file_name"), suffix), lit(PROCESSING_SUFFIX))


class SamParseResult(NamedTuple):
    """Typed `records` and `rejected` lines from SAM files, without duplicates and with adjacent lines colocated.

    `depths` holds partial counts `n` that sum to the input line count per `sample_id`. It requires no parsing.
    """

    records: DataFrame
    rejected: DataFrame
    depths: DataFrame


def read_sam(spark: SparkSession, source: str) -> SamParseResult:
    """Parse all `.sam` files in a folder, or in a Parquet table of their lines."""
    if is_parquet(source):
        return parse_unordered_lines(
            filter_sam_lines(read_with_schema(spark, source, "sam_lines"))
        )
    return read_sam_files(spark, [source])


def filter_sam_lines(lines: DataFrame) -> DataFrame:
    """Filter out lines from files without the `.sam` extension, such as incomplete transfers."""
    return lines.filter(col("file_name").endswith(SAM_EXTENSION)).select(
        "file_name", "line_no", "line_text"
    )


def parse_unordered_lines(lines: DataFrame) -> SamParseResult:
    """Parse numbered lines that may be unordered or duplicated. A single shuffle groups and deduplicates them."""
    chunk_window = Window.partitionBy(
        "file_name", position_bin("line_no", LINES_PER_CHUNK)
    ).orderBy("line_no")
    is_duplicate = lag("line_no").over(chunk_window).eqNullSafe(col("line_no"))
    flagged = (df.withColumn("is_repeat", is_duplicate) for df in _parse_lines(lines))
    depths = lines.groupBy("file_name").agg(
        extract_sample_id(SAM_EXTENSION).alias("sample_id"), count("*").alias("n")
    )
    return SamParseResult(
        *(df.filter("NOT is_repeat").drop("is_repeat") for df in flagged),
        depths.drop("file_name"),
    )


def read_sam_files(spark: SparkSession, paths: Sequence[str]) -> SamParseResult:
    """Parse large files in parallel splits without shuffling lines. A count-only pass determines line numbers."""
    # Both passes must use identical splits, even if the cluster is resized between them.
    session = create_isolated_session(
        spark, {"spark.sql.files.minPartitionNum": get_core_count(spark)}
    )
    split_keys = ["file_name", "split_start"]
    lines = session.read.text(
        list(paths), lineSep="\n", pathGlobFilter=f"*{SAM_EXTENSION}"
    ).select(
        source_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits = materialize(
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_id"))
        .select(
            *split_keys, "n_lines", (cumulative_lines - col("last_id")).alias("shift")
        )
    )
    numbered = join_dimension(lines, splits, split_keys).withColumn(
        "line_no", col("row_id") + col("shift")
    )
    depths = splits.select(
        extract_sample_id(SAM_EXTENSION).alias("sample_id"), col("n_lines").alias("n")
    )
    return SamParseResult(*_parse_lines(numbered), depths)


def _parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    rejected = get_rejected_lines(lines).withColumn(
        "sample_id", extract_sample_id(SAM_EXTENSION)
    )
    return parse_valid_records(lines), rejected


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return non-header lines with their `fields` and a rejection `reason`, which is null for valid lines."""
    text, fields = col("line_text"), col("fields")
    reason = when(text == "", "empty").when(
        size(fields) < len(_MANDATORY_FIELDS), "too_few_fields"
    )
    for name in _INTEGER_FIELDS:
        field = fields[_MANDATORY_FIELDS.index(name)]
        reason = reason.when(
            ~field.rlike(r"\A-?[0-9]+\z") | field.try_cast("int").isNull(),
            f"bad_{name}",
        )
    return (
        lines.filter(~text.startswith("@"))
        .withColumn("fields", with_pushdown_barrier(split(text, "\t")))
        .withColumn("reason", when(~text.rlike(_WELL_FORMED_RECORD_PATTERN), reason))
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Return a typed record for each line with at least eleven fields whose numeric fields are 32-bit integers."""
    mandatory_columns = [
        expr(f"try_cast(get(fields, {index}) AS {RECORD_FIELDS[name]}) AS {name}")
        for index, name in enumerate(_MANDATORY_FIELDS)
    ]
    tags = F.slice("fields", len(_MANDATORY_FIELDS) + 1, size("fields")).alias("tags")
    return (
        _validate_lines(lines)
        .filter(col("reason").isNull())
        .select(
            "file_name",
            "line_no",
            extract_sample_id(SAM_EXTENSION).alias("sample_id"),
            *mandatory_columns,
            tags,
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that are neither headers nor valid records, each with its first rejection reason."""
    return (
        _validate_lines(
            lines.filter(~col("line_text").rlike(_WELL_FORMED_RECORD_PATTERN))
        )
        .filter(col("reason").isNotNull())
        .select(
            "file_name",
            "line_no",
            "reason",
            size("fields").alias("n_fields"),
            "line_text",
        )
    )


def parse_contig_lengths(lines: DataFrame) -> DataFrame:
    """Return the `contig_length` from the first valid @SQ line for each file and `rname`."""

    def extract_first_value(tag: str) -> Column:
        return get(regexp_extract_all("line_text", lit(rf"\t{tag}:([^\t]*)"), 1), 0)

    length = col("length")
    return (
        lines.filter(col("line_text").startswith("@SQ\t"))
        .select(
            "file_name",
            "line_no",
            extract_first_value("SN").alias("rname"),
            extract_first_value("LN").alias("length"),
        )
        .filter(
            col("rname").isNotNull()
            & length.rlike(r"\A[0-9]{1,10}\z")
            & (length.try_cast("bigint") > 0)
        )
        .groupBy("file_name", "rname")
        .agg(min_by(length.try_cast("bigint"), "line_no").alias("contig_length"))
    )
