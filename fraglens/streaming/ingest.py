"""Streaming ingestion of alignments, either as whole files or as numbered lines of text.

Records are deduplicated no matter how late a duplicate arrives. Tracking every record would require unbounded
streaming state, so each batch is anti-joined against its target partitions, without listing any others. This
also makes retries idempotent: a batch replayed after a crash appends only the missing rows.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring_index, when

from fraglens.functions.reads import is_fragment
from fraglens.plans import layout
from fraglens.sources import bam, sam
from fraglens.sources.alignments import (
    append_by_sample,
    get_order_columns,
    read_alignments,
    read_partitions,
    chunk_partition_expr,
)
from fraglens.sources.storage import literal_path, make_folder
from fraglens.streaming.arrivals import stream_file_paths
from fraglens.streaming.runner import run_stream
from fraglens.workspace import run_concurrently


@dataclass(frozen=True)
class _IncrementalLoader:
    """Appends records and quarantined input for one file format, skipping rows that are already stored."""

    output: str
    ending: str
    set_aside: str

    @property
    def records_path(self) -> str:
        return f"{self.output}/{layout.ALIGNMENTS}"

    @property
    def set_aside_path(self) -> str:
        return f"{self.output}/{self.set_aside}"

    def create_tables(self, spark: SparkSession) -> None:
        make_folder(spark, self.records_path)
        make_folder(spark, self.set_aside_path)

    def append(
        self, source_keys: DataFrame, records: DataFrame, rejected: DataFrame
    ) -> None:
        """Append new rows. `source_keys` is cheap to scan and has each row's `file_name` and, if known, position."""
        chunk = (
            chunk_partition_expr(source_keys)
            if get_order_columns(source_keys)
            else lit(None)
        )
        # One entry per partition that this batch writes to.
        partitions = (
            source_keys.select(sam.extract_sample_id(self.ending), chunk)
            .distinct()
            .collect()
        )
        tables = {self.records_path: records, self.set_aside_path: rejected}
        run_concurrently(
            source_keys.sparkSession,
            *(partial(_append_missing, *table, partitions) for table in tables.items()),
        )


def _append_missing(
    path: str, rows: DataFrame, partitions: list[tuple[str, int | None]]
) -> None:
    keys = rows.select("file_name", *get_order_columns(rows))
    existing_keys = read_partitions(rows.sparkSession, path, keys.schema, partitions)
    new_rows = rows.join(existing_keys, keys.columns, "left_anti").withColumn(
        "_stretch", chunk_partition_expr(rows)
    )
    append_by_sample(
        new_rows.hint("rebalance", "sample_id", "_stretch").drop("_stretch"), path
    )


def _create_sam_loader(output: str) -> _IncrementalLoader:
    return _IncrementalLoader(output, sam.SAM_EXTENSION, layout.QUARANTINE)


def _create_bam_loader(output: str) -> _IncrementalLoader:
    return _IncrementalLoader(output, bam.BAM_SUFFIX, layout.DAMAGED_FILES)


def ingest_files(
    spark: SparkSession,
    folder: str,
    output: str,
    file_format: Literal["sam", "bam"],
    follow: bool = False,
) -> None:
    """Append new alignment files in `folder` to the alignment table and quarantine invalid input.

    New files are read in parallel splits, as in a batch load. A file must be complete when it gets its final name.
    With `follow`, the job keeps running and waits for new files.
    """
    loader = (
        _create_bam_loader(output)
        if file_format == "bam"
        else _create_sam_loader(output)
    )
    read_files = bam.read_bam_files if file_format == "bam" else sam.read_sam_files

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # A batch has a bounded number of paths, but contains duplicates if a file name looks like a glob pattern.
        paths = sorted({literal_path(row.path) for row in batch.collect()})
        files = batch.select(substring_index("path", "/", -1).alias("file_name"))
        if paths:
            records, rejected, _ = read_files(spark, paths)
            loader.append(files, records, rejected)

    loader.create_tables(spark)
    run_stream(
        stream_file_paths(spark, folder, loader.ending),
        "append",
        process_batch,
        output,
        f"{file_format}_files",
        follow,
    )


def ingest_lines(lines: DataFrame, output: str, follow: bool = False) -> DataFrame:
    """Append a stream of numbered lines to the alignment and quarantine tables, and return counts per file.

    A file's lines may be spread across batches in any order.
    """
    spark = lines.sparkSession
    loader = _create_sam_loader(output)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        sam_lines = sam.filter_sam_lines(batch)
        parsed = sam.parse_unordered_lines(sam_lines)
        loader.append(sam_lines, parsed.records, parsed.rejected)

    loader.create_tables(spark)
    run_stream(lines, "append", process_batch, output, "sam_lines", follow)
    records = read_alignments(
        spark, loader.records_path, "file_name string, flag int, tlen int"
    )
    rejected = spark.read.schema("file_name string, reason string").parquet(
        loader.set_aside_path
    )
    return _count_lines_by_file(records.unionByName(rejected, allowMissingColumns=True))


def _count_lines_by_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        sam.extract_sample_id(sam.SAM_EXTENSION).alias("sample_id"),
        count("flag").alias("n_records"),
        count("reason").alias("n_rejected"),
        count_if(is_fragment()).alias("n_fragments"),
        F.sum(when(is_fragment(), col("tlen")).otherwise(0)).alias("tlen_sum"),
    )
