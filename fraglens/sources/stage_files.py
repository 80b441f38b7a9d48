"""Readers and writers for the per-sample text files that feature extraction produces and later stages consume.

A source is a folder of files named `<sample>_<kind>.txt`, a Parquet table of such files (`file_name`,
`file_text`), or an extraction output folder, partitioned as `<kind>/sample_id=<sample>/`.
When reading a folder, Spark ignores names that begin with `_` or `.`.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    max_by,
    nullifzero,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fraglens.features import (
    INSERT_SIZE_FEATURES,
    METHYLATION_FEATURES,
    POSITION_FEATURES,
)
from fraglens.functions.reads import position_bin
from fraglens.functions.scalars import (
    array_literal,
    with_pushdown_barrier,
    is_finite,
    remove_suffix,
)
from fraglens.operators.order_statistics import with_cumulative_counts
from fraglens.sources.sinks import write_result
from fraglens.sources.storage import (
    count_files,
    is_committed,
    is_parquet,
    source_file_name,
    with_empty_files,
)
from fraglens.sources.tables import read_with_schema
from fraglens.workspace import (
    get_core_count,
    create_literal_df,
    create_isolated_session,
    get_shuffle_partitions,
)


class SummarySpec(NamedTuple):
    """A feature family whose per-sample file is one line: the sample ID and the `features`, space-separated."""

    name: str
    kind: str
    features: tuple[str, ...]


INSERT_SIZES = "insert_sizes"
END_MOTIFS = "end_motifs"
POSITION_BINS = "position_bins"
INSERT_SUMMARY = SummarySpec("insert_size", "insert_stats", INSERT_SIZE_FEATURES)
METHYLATION_SUMMARY = SummarySpec("methylation", "methylation", METHYLATION_FEATURES)
POSITION_SUMMARY = SummarySpec("positions", "position_stats", POSITION_FEATURES)
SUMMARIES = (INSERT_SUMMARY, METHYLATION_SUMMARY, POSITION_SUMMARY)
KINDS = (
    INSERT_SIZES,
    END_MOTIFS,
    POSITION_BINS,
    *(summary.kind for summary in SUMMARIES),
)

# Headers and line formats for motif count files and position bin files.
SECTION_HEADERS = {"start": "=== START MOTIFS ===", "end": "=== END MOTIFS ==="}
MOTIF_LINE_FORMAT = "%7d %s"
BIN_COMMENT = "# Position bins (1Mb windows)"
BIN_LINE_FORMAT = "%d %d"

SIZES_PER_PART = 2_000_000

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_WHITESPACE_CHARS = " \t\r"
_UNSIGNED_NUMBER_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def get_file_suffix(kind: str) -> str:
    return f"_{kind}.txt"


def read_files(spark: SparkSession, source: str, *kinds: str) -> DataFrame:
    """Return the `sample_id`, full `text` and `kind` of each file of the given kinds, including empty files."""
    return _read(spark, source, kinds, whole=True)


def read_lines(spark: SparkSession, source: str, *kinds: str) -> DataFrame:
    """Like `read_files`, but return one row per line. Large files are read in parallel splits."""
    return _read(spark, source, kinds, whole=False)


def _read(
    spark: SparkSession, source: str, kinds: Sequence[str], whole: bool
) -> DataFrame:
    if is_parquet(source):
        return _read_table(spark, source, kinds, whole)
    dfs = [
        _read_folder(spark, source, kind, whole).withColumn("kind", lit(kind))
        for kind in kinds
    ]
    return reduce(DataFrame.unionByName, dfs)


def _read_table(
    spark: SparkSession, source: str, kinds: Sequence[str], whole: bool
) -> DataFrame:
    name = col("file_name")
    matches_kind = {kind: name.endswith(get_file_suffix(kind)) for kind in kinds}
    sample_id = coalesce(
        *(
            when(matches_kind[kind], remove_suffix(name, get_file_suffix(kind)))
            for kind in kinds
        )
    )
    file_kind = coalesce(*(when(matches_kind[kind], kind) for kind in kinds))
    text = col("file_text") if whole else explode(split("file_text", "\n"))
    files = read_with_schema(spark, source, "stage_files").filter(
        reduce(or_, matches_kind.values())
    )
    return files.withColumns({"sample_id": sample_id, "kind": file_kind}).select(
        "sample_id", text.alias("text"), "kind"
    )


def _find_output_folder(spark: SparkSession, source: str, kind: str) -> str | None:
    """Return the committed extraction output folder for `kind`, or None if `source` has none."""
    folder = source if source.rstrip("/").endswith(f"/{kind}") else f"{source}/{kind}"
    return folder if not is_parquet(source) and is_committed(spark, folder) else None


def _read_folder(spark: SparkSession, source: str, kind: str, whole: bool) -> DataFrame:
    suffix = get_file_suffix(kind)
    if output_folder := _find_output_folder(spark, source, kind):
        # By default partition discovery runs one task per sample folder, which costs far more than the listing itself.
        session = create_isolated_session(
            spark, {_LISTING_TASKS_SETTING: get_core_count(spark)}
        )
        parts = session.read.schema("text string, sample_id string").text(
            output_folder, wholetext=whole, lineSep="\n"
        )
        if not count_files(parts):
            parts = create_literal_df(spark, [], parts.schema)
        # Spark stores an empty partition value as null.
        return parts.fillna("", "sample_id").select("sample_id", "text")

    pattern = f"*{suffix}"
    scan = spark.read.text(
        source,
        wholetext=whole,
        lineSep="\n",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    files = scan.select(
        source_file_name().alias("file_name"), col("value").alias("text")
    )
    if whole:
        files = with_empty_files(files, scan).fillna("")
    return files.select(
        remove_suffix(col("file_name"), suffix).alias("sample_id"), "text"
    )


def parse_size_lists(lines: DataFrame) -> DataFrame:
    """Count fragments (`n`) per sample and `insert_size`. Malformed lines count as `n_skipped` under a null size."""
    # A list has only a few hundred distinct lines, so aggregate first and parse each one once.
    line_counts = lines.groupBy("sample_id", "text").agg(count("*").alias("n_lines"))
    token = btrim("text", lit(_WHITESPACE_CHARS))
    size = col("insert_size")
    return (
        line_counts.filter(token != "")
        .withColumn(
            "insert_size",
            when(token.rlike(r"\A[0-9]{1,9}\z"), nullifzero(token.try_cast("int"))),
        )
        .groupBy("sample_id", "insert_size")
        .agg(
            when(size.isNotNull(), F.sum("n_lines")).otherwise(0).alias("n"),
            when(size.isNull(), F.sum("n_lines")).otherwise(0).alias("n_skipped"),
        )
    )


def _extract_two_token_lines(
    text: Column, first_pattern: str, second_pattern: str
) -> Column:
    """Extract the lines of `text` that consist of two tokens matching the patterns, with whitespace as spaces."""
    normalized = replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return regexp_extract_all(
        normalized, lit(rf"(?md)^ *+({first_pattern} ++{second_pattern}) *+$"), 1
    )


def _first_token() -> Column:
    return substring_index("entry", " ", 1)


def _second_token() -> Column:
    return substring_index("entry", " ", -1)


def parse_bin_files(files: DataFrame) -> DataFrame:
    """Return `sample_id`, `bin_no` and `n` for each well-formed line, skipping comments and malformed lines."""
    entries = _extract_two_token_lines(col("text"), "[0-9]{1,4}", "[0-9]{1,12}")
    return files.select("sample_id", explode(entries).alias("entry")).select(
        "sample_id",
        _first_token().cast("bigint").alias("bin_no"),
        _second_token().cast("bigint").alias("n"),
    )


def parse_motif_files(files: DataFrame) -> DataFrame:
    """Return `sample_id`, `side`, `motif` and `n` for each entry under a section header, keeping the last duplicate.

    The compact files are shuffled before being exploded into entries, so deduplication needs no further shuffle.
    """
    # Skipping to a line's first '=' lets the regex fail fast on non-header lines.
    sections = split(
        "text", rf"(?d)\n(?=[^=\n]*+.*?(?:{'|'.join(SECTION_HEADERS.values())}))"
    )
    first_line = substring_index("section", "\n", 1)
    side = coalesce(
        *(
            when(first_line.contains(header), side)
            for side, header in SECTION_HEADERS.items()
        )
    )
    entries = _extract_two_token_lines(col("section"), "[0-9]{1,12}", r"[^ \n]++")
    entry_order = shiftleft(col("section_no").cast("bigint"), 32) + col("entry_no")
    return (
        files.repartition(get_shuffle_partitions(files.sparkSession), "sample_id")
        .select("sample_id", posexplode(sections).alias("section_no", "section"))
        .withColumn("side", with_pushdown_barrier(side))
        .filter(col("side").isNotNull())
        .select(
            "sample_id",
            "side",
            "section_no",
            posexplode(entries).alias("entry_no", "entry"),
        )
        .groupBy("sample_id", "side", _second_token().alias("motif"))
        .agg(max_by(_first_token().cast("bigint"), entry_order).alias("n"))
    )


def read_summary_files(
    spark: SparkSession, source: str, summaries: Sequence[SummarySpec] = SUMMARIES
) -> DataFrame:
    """Read and validate the single-line summary files of the given feature families as one DataFrame.

    Each row has its `fields` as strings and any validation error in `problem`. Empty fields are read as null in
    extraction output, which encodes nulls that way, and as a count of 0 in archived files.
    """

    def lookup_by_kind(getter: Callable[[SummarySpec], str | int]) -> Column:
        return coalesce(
            *(
                when(col("kind") == summary.kind, getter(summary))
                for summary in summaries
            )
        )

    tokens, fields = col("tokens"), col("fields")
    non_null = array_compact(fields)
    all_numeric = forall(
        non_null,
        lambda field: field.rlike(_UNSIGNED_NUMBER_PATTERN)
        & is_finite(field.try_cast("double")),
    )
    validation_error = (
        when(
            F.size(fields) != lookup_by_kind(lambda summary: len(summary.features)),
            "wrong_field_count",
        )
        .when(tokens[0] != col("sample_id"), "wrong_sample_id")
        .when(~all_numeric, "bad_number")
    )
    archived_kinds = [
        summary.kind
        for summary in summaries
        if not _find_output_folder(spark, source, summary.kind)
    ]
    default = when(col("kind").isin(archived_kinds), "0")
    values = transform(
        F.slice(tokens, 2, F.size(tokens)),
        lambda field: when(field == "", default).otherwise(field),
    )
    return (
        read_files(spark, source, *(summary.kind for summary in summaries))
        .withColumn(
            "tokens",
            with_pushdown_barrier(split(expr(r"trim(TRAILING '\r\n' FROM text)"), " ")),
        )
        .withColumn("fields", values)
        .withColumn("summary", lookup_by_kind(lambda summary: summary.name))
        .select(
            "sample_id", "summary", "text", "fields", validation_error.alias("problem")
        )
    )


def to_wide_summary(
    summary_files: DataFrame, summary: SummarySpec, data_type: str = "double"
) -> DataFrame:
    """Convert the valid files of one feature family to wide format, with one column per feature."""
    columns = [
        f"try_cast(get(fields, {index}) AS {data_type}) AS {name}"
        for index, name in enumerate(summary.features)
    ]
    valid_files = summary_files.filter(
        (col("summary") == summary.name) & col("problem").isNull()
    )
    return valid_files.selectExpr("sample_id", *columns)


def to_long_summary(summary_files: DataFrame) -> DataFrame:
    """Convert the valid files of all feature families to long format, with one `value` per sample and `feature`."""
    names = coalesce(
        *(
            when(col("summary") == spec.name, array_literal(spec.features))
            for spec in SUMMARIES
        )
    )
    return (
        summary_files.filter(col("problem").isNull())
        .select("sample_id", "summary", posexplode("fields").alias("place", "field"))
        .select(
            "sample_id",
            "summary",
            get(names, "place").alias("feature"),
            expr("double(field) AS value"),
        )
    )


def _write_sample_files(
    rows: DataFrame, text: Column, output: str, kind: str, part_keys: Sequence[str] = ()
) -> None:
    """Write one file per sample, or per sample and part. File creation dominates, so spread it across all tasks."""
    # Hash the key: after grouping by ID, Spark skips a shuffle on the raw ID and coalesces small groups into one task.
    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), xxhash64("sample_id", *part_keys)
    ).withColumn("text", text)
    write_result(
        repartitioned.select("sample_id", "text"),
        f"{output}/{kind}",
        "text",
        by=["sample_id"],
    )


def _collect_sorted_lines(
    sort_key: Column | str, line: Column, condition: Column
) -> Column:
    """Aggregate a file section's lines into a sorted array, bounded by the motif vocabulary or chromosome length."""
    return sort_array(
        collect_list(when(condition, struct(sort_key, line.alias("line"))))
    )["line"]


def write_size_lists(counts: DataFrame, output: str) -> None:
    """Write one line per fragment with its length, grouped by length. High-depth samples span several part files.

    Only the counts per length are shuffled. The write tasks expand them into lines.
    """
    end, part = col("cumulative_n"), col("part")
    start = end - col("n")
    parts = explode(
        sequence(
            position_bin(start, SIZES_PER_PART), position_bin(end - 1, SIZES_PER_PART)
        )
    )
    n_lines = least(end, (part + 1) * SIZES_PER_PART) - greatest(
        start, part * SIZES_PER_PART
    )
    text = array_join(
        array_repeat(col("insert_size").cast("string"), n_lines.cast("int")), "\n"
    )
    counts_with_parts = with_cumulative_counts(
        counts, ["sample_id"], "insert_size"
    ).withColumn("part", parts)
    _write_sample_files(counts_with_parts, text, output, INSERT_SIZES, ["part"])


def write_motif_files(
    ranked_counts: DataFrame, samples: DataFrame, output: str
) -> None:
    """Write one motif count file with start and end sections per sample, including samples without motifs."""
    line = format_string(MOTIF_LINE_FORMAT, "n", "motif")
    section_exprs = []
    for side, header in SECTION_HEADERS.items():
        section_exprs += [
            lit(header),
            _collect_sorted_lines("motif_rank", line, col("side") == side),
        ]
    entries = ranked_counts.unionByName(
        samples.select("sample_id"), allowMissingColumns=True
    )
    contents = entries.groupBy("sample_id").agg(
        concat_ws("\n", *section_exprs).alias("text")
    )
    _write_sample_files(contents, col("text"), output, END_MOTIFS)


def write_bin_files(counts: DataFrame, samples: DataFrame, output: str) -> None:
    """Write one position bin file per sample, including samples without fragments."""
    lines = _collect_sorted_lines(
        "bin_no", format_string(BIN_LINE_FORMAT, "bin_no", "n"), col("n").isNotNull()
    )
    entries = counts.unionByName(samples.select("sample_id"), allowMissingColumns=True)
    contents = entries.groupBy("sample_id").agg(
        concat_ws("\n", lit(BIN_COMMENT), lines).alias("text")
    )
    _write_sample_files(contents, col("text"), output, POSITION_BINS)


def write_summary_lines(table: DataFrame, summary: SummarySpec, output: str) -> None:
    """Write one single-line summary file per sample. Nulls are written as empty fields."""
    fields = [expr(f"coalesce(string({name}), '')") for name in summary.features]
    _write_sample_files(
        table, concat_ws(" ", "sample_id", *fields), output, summary.kind
    )
