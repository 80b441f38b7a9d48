"""Read binary alignment (BAM) files in parallel byte ranges, so large files are split across tasks.

Each range is decoded once into a staging table, along with a status report. The offset of a range's first record
has to be guessed. The guess is confirmed if the previous range ended at that exact offset; otherwise the range is
retried from where the previous one ended. The reports are then used to filter out corrupt files and number the records.
"""

import io
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraglens.operators.joins import join_dimension
from fraglens.sources.bam_blocks import DECODING_ERRORS, BamReader
from fraglens.sources.bam_records import decode_records
from fraglens.sources.sam import extract_sample_id
from fraglens.sources.storage import is_parquet, source_file_name, with_empty_files
from fraglens.sources.tables import RECORD_FIELDS, RECORD_SCHEMA, read_with_schema
from fraglens.workspace import get_core_count, materialize, create_staging_folder

BAM_SUFFIX = ".bam"
RANGE_BYTES = 32 << 20
RANGES_PER_TASK = 4
READ_AHEAD_BYTES = 4 << 20
RECORDS_PER_BATCH = 5_000
# Decoding has a fixed per-batch overhead, so files below this size are combined into batches of about this size.
SMALL_FILE_BYTES = 256 << 10

_RANGE_KEYS = ["file_name", "range_start"]
_ATTEMPT_KEYS = [*_RANGE_KEYS, "attempt_no"]
# A report row holds a range's record count, its start and end virtual offsets, and its decoding error, if any.
# A record row holds its `ordinal` within the range instead.
_REPORT_COLUMNS = [*_ATTEMPT_KEYS, "n", "began", "ended", "problem"]
_STAGED_SCHEMA = (
    "file_name string, range_start bigint, n bigint, began bigint, ended bigint, problem string, ordinal bigint, "
    f"{RECORD_SCHEMA}"
)


class BamDelivery(NamedTuple):
    """Decoding result: numbered `records` from valid files, and `damaged` files with their first error in `problem`.

    The counts `n` in `depths` sum to the record count per `sample_id` and don't require a scan of the records.
    """

    records: DataFrame
    damaged: DataFrame
    depths: DataFrame


class _SmallFile(NamedTuple):
    """The raw `records` of a single-range file, with their start and end virtual offsets."""

    part: dict
    records: list[bytes]
    began: int
    ended: int


def read_bam(
    spark: SparkSession, source: str, range_bytes: int = RANGE_BYTES
) -> BamDelivery:
    """Decode all `.bam` files in a folder, or in a Parquet table of `file_name` and `file_bytes`."""
    if not is_parquet(source):
        return read_bam_files(spark, [source], range_bytes)
    bam_table = read_with_schema(spark, source, "bam_files").where(
        col("file_name").endswith(BAM_SUFFIX)
    )
    files = bam_table.selectExpr(
        "file_name", "bigint(length(file_bytes)) AS size", "file_bytes AS content"
    )
    total_bytes, n_large = files.agg(
        F.sum("size"), count_if(col("size") > range_bytes)
    ).first()
    if n_large:
        stage_files = partial(_stage_large_files, create_staging_folder(spark))
        large_files = _map_partitions_to_batches(
            files.where(col("size") > range_bytes),
            stage_files,
            "file_name string, size long, path string",
        )
        files = files.where(col("size") <= range_bytes).unionByName(
            materialize(large_files), allowMissingColumns=True
        )
    return _decode_files(files, total_bytes or 0, range_bytes)


def read_bam_files(
    spark: SparkSession, paths: Sequence[str], range_bytes: int = RANGE_BYTES
) -> BamDelivery:
    """Decode the `.bam` files at `paths`, which may be files or folders."""
    scan = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{BAM_SUFFIX}")
        .load(list(paths))
    )
    listing = scan.select(
        source_file_name().alias("file_name"), col("length").alias("size"), "path"
    )
    files = materialize(with_empty_files(listing, scan).fillna(0, "size"))
    return _decode_files(files, files.agg(F.sum("size")).first()[0] or 0, range_bytes)


def _decode_files(files: DataFrame, total_bytes: int, range_bytes: int) -> BamDelivery:
    """Decode `files` by byte range. Each row has either a `path` or, if the file fits in one range, its `content`."""
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(range_bytes))
    ranges = files.withColumn("range_start", explode(starts))
    ranges = ranges.withColumn(
        "range_end", least(col("range_start") + range_bytes, "size")
    )
    n_tasks = max(
        math.ceil(total_bytes / (RANGES_PER_TASK * range_bytes)),
        get_core_count(files.sparkSession),
    )

    def decode_and_stage(parts: DataFrame, attempt_no: int) -> DataFrame:
        rows = materialize(
            _map_partitions_to_batches(
                parts.repartition(n_tasks), _decode_ranges, _STAGED_SCHEMA
            )
        )
        return rows.withColumn("attempt_no", lit(attempt_no))

    def select_reports(rows: DataFrame) -> DataFrame:
        return rows.where("n IS NOT NULL").select(*_REPORT_COLUMNS)

    staged = decode_and_stage(ranges, 0)
    attempt_counter = count(1)
    reports = _link_range_reports(select_reports(staged))
    while not (
        mismatched := reports.where(
            "known_begin IS NOT NULL AND NOT known_begin <=> began"
        )
    ).isEmpty():
        retried = decode_and_stage(
            ranges.join(mismatched.select(*_RANGE_KEYS, "known_begin"), _RANGE_KEYS),
            next(attempt_counter),
        )
        staged = staged.union(retried)
        reports = _link_range_reports(
            select_reports(reports.join(mismatched, _RANGE_KEYS, "left_anti")).union(
                select_reports(retried)
            )
        )

    valid_attempts = reports.where("file_problem IS NULL").select(
        *_ATTEMPT_KEYS, "n_before"
    )
    records = join_dimension(
        staged.where("ordinal IS NOT NULL"), valid_attempts, _ATTEMPT_KEYS
    )
    corrupt_files = reports.where("range_start = 0 AND file_problem IS NOT NULL")
    sample_id = extract_sample_id(BAM_SUFFIX).alias("sample_id")
    return BamDelivery(
        records.select(
            "file_name",
            expr("n_before + ordinal AS record_no"),
            sample_id,
            *RECORD_FIELDS,
        ),
        corrupt_files.select(
            "file_name", col("file_problem").alias("problem"), sample_id
        ),
        reports.where("file_problem IS NULL AND n > 0").select(sample_id, "n"),
    )


def _link_range_reports(reports: DataFrame) -> DataFrame:
    """Add the previous range's end offset, the preceding record count and the file's first error to each report."""
    file_window = Window.partitionBy("file_name").orderBy("range_start")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        reports.withColumns(
            {
                "known_begin": lag("ended").over(file_window),
                "n_before": F.sum("n").over(file_window) - col("n"),
                "file_problem": first("problem", ignorenulls=True).over(
                    unbounded_window
                ),
            }
        )
    )


def _map_partitions_to_batches(
    rows: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows. It yields batches as dicts of columns; missing columns are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(columns: dict) -> pa.RecordBatch:
        n_rows = len(columns["file_name"])
        null_columns = {
            field.name: pa.nulls(n_rows, field.type)
            for field in arrow_schema
            if field.name not in columns
        }
        return pa.record_batch(columns | null_columns, arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_batches = map(
            to_record_batch, func(row for batch in batches for row in batch.to_pylist())
        )
        yield from map(pa.concat_batches, _iter_batches(output_batches))

    return rows.mapInArrow(process_partition, schema)


def _iter_batches(parts: Iterator[Sequence]) -> Iterator[list[Sequence]]:
    """Group consecutive parts into batches of about `RECORDS_PER_BATCH` items."""
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part)
        if size >= RECORDS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if size:
        yield batch


def _decode_ranges(parts: Iterable[dict]) -> Iterator[dict]:
    """Yield the records and reports for a task's byte ranges."""
    small_files, n_bytes = [], 0
    for byte_range in parts:
        is_whole_file = (
            byte_range["range_end"] - byte_range["range_start"] == byte_range["size"]
            and byte_range.get("known_begin") is None
        )
        if not is_whole_file or byte_range["size"] >= SMALL_FILE_BYTES:
            yield from _decode_range(byte_range)
            continue
        small_files.append(byte_range)
        n_bytes += byte_range["size"]
        if n_bytes >= SMALL_FILE_BYTES:
            yield from _decode_small_files(small_files)
            small_files, n_bytes = [], 0
    yield from _decode_small_files(small_files)


def _decode_small_files(parts: Sequence[dict]) -> Iterator[dict]:
    """Batch-decode files with the same contigs. On failure, decode them individually to isolate corrupt files."""
    files_by_contigs = defaultdict(list)
    retry_ranges = []
    for byte_range in parts:
        with _open_input_file(byte_range) as file:
            try:
                reader = BamReader(file, byte_range["size"])
                start_offset = reader.tell()
                records = list(
                    chain.from_iterable(
                        reader.records(start_offset, byte_range["range_end"])
                    )
                )
                files_by_contigs[tuple(reader.contigs)].append(
                    _SmallFile(byte_range, records, start_offset, reader.tell())
                )
            except DECODING_ERRORS:
                retry_ranges.append(byte_range)
    for contigs, files in files_by_contigs.items():
        try:
            yield from _decode_file_batch(files, contigs)
        except DECODING_ERRORS:
            retry_ranges += [file.part for file in files]
    for byte_range in retry_ranges:
        yield from _decode_range(byte_range)


def _decode_file_batch(
    files: Sequence[_SmallFile], contigs: Sequence[str]
) -> list[dict]:
    """Return the records of all files, followed by their reports. Raises a decoding error if any record is corrupt."""
    byte_ranges, records, start_offsets, end_offsets = zip(*files, strict=True)
    counts = np.fromiter(map(len, records), np.int64)
    keys = {
        key: pa.array([byte_range[key] for byte_range in byte_ranges])
        for key in _RANGE_KEYS
    }
    reports = keys | {"n": counts, "began": start_offsets, "ended": end_offsets}
    if not counts.any():
        return [reports]
    file_indices = np.repeat(np.arange(len(files)), counts)
    ordinals = (
        1 + np.arange(len(file_indices)) - (counts.cumsum() - counts)[file_indices]
    )
    record_keys = {key: values.take(file_indices) for key, values in keys.items()} | {
        "ordinal": ordinals
    }
    return [
        record_keys | decode_records(list(chain.from_iterable(records)), contigs),
        reports,
    ]


def _decode_range(byte_range: dict) -> Iterator[dict]:
    """Yield a range's record batches, stopping at the first decoding error, then yield its report."""
    n_records = 0
    start_offset = byte_range.get("known_begin")
    end_offset = None
    error_message = None
    with _open_input_file(byte_range) as file:
        try:
            reader = BamReader(file, byte_range["size"])
            start_offset = (
                reader.guess_record(byte_range["range_start"])
                if start_offset is None
                else start_offset
            )
            for blocks in _iter_batches(
                reader.records(start_offset, byte_range["range_end"])
            ):
                records = list(chain.from_iterable(blocks))
                keys = {
                    key: pa.repeat(byte_range[key], len(records)) for key in _RANGE_KEYS
                }
                ordinals = n_records + 1 + np.arange(len(records))
                yield keys | {"ordinal": ordinals} | decode_records(
                    records, reader.contigs
                )
                n_records += len(records)
            end_offset = reader.tell()
        except DECODING_ERRORS as error:
            error_message = f"{type(error).__name__}: {error}"
    keys = {key: [byte_range[key]] for key in _RANGE_KEYS}
    yield keys | {
        "n": [n_records],
        "began": [start_offset],
        "ended": [end_offset],
        "problem": [error_message],
    }


def _stage_large_files(folder: str, files: Iterable[dict]) -> Iterator[dict]:
    """Copy multi-range files to the shared staging folder so that each task can read its own range."""
    for row in files:
        path = f"{folder}/{uuid.uuid4().hex}{BAM_SUFFIX}"
        file_system, fs_path = _resolve_filesystem(path)
        with file_system.open_output_stream(fs_path) as file:
            file.write(row["content"])
        yield {"file_name": [row["file_name"]], "size": [row["size"]], "path": [path]}


def _open_input_file(byte_range: dict) -> BinaryIO:
    if byte_range.get("path") is None:
        return io.BytesIO(byte_range.get("content"))
    file_system, fs_path = _resolve_filesystem(byte_range["path"])
    return io.BufferedReader(file_system.open_input_file(fs_path), READ_AHEAD_BYTES)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, for use on executors."""
    scheme, authority = urlsplit(path)[:2]
    if scheme in ("", "file"):
        return LocalFileSystem(), path.removeprefix("file:")
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return file_system, root.rstrip("/") + path.removeprefix(f"{scheme}://{authority}")
