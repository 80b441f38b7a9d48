"""Typed Parquet alignment table, partitioned for per-sample reads.

Each sample normally has a dedicated folder. If a batch load has so many low-depth samples that the folder overhead
would outweigh their data, those samples are hash-bucketed by id into a fixed number of shared folders and sorted by id.
Each folder is further partitioned into chunks (the `stretch` column) by record position in the source file. Batch
loads, streaming appends and sample replacements all use this layout, as do their quarantine tables.
"""

import zlib
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    crc32,
    exists,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fraglens.functions.reads import position_bin
from fraglens.operators.joins import join_dimension
from fraglens.sources.sinks import write_result
from fraglens.sources.storage import (
    find_existing_paths,
    literal_path,
    make_folder,
    format_partition_name,
)
from fraglens.sources.tables import SCHEMAS
from fraglens.workspace import create_literal_df, materialize

FOLDER_COLUMN = "sample_folder"
# The prefix stops partition type inference from reading ids such as '007' and '' as a number or null.
FOLDER_PREFIX = "of-"
SHARED_PREFIX = "shared-"
# Readers use this bucket count to locate a sample's shared folder, so it is part of the storage layout.
NUM_SHARED_FOLDERS = 32
RECORDS_PER_OWN_FOLDER = 100_000
CHUNK_COLUMN = "stretch"
RECORDS_PER_STRETCH = 10_000_000
# Columns that give a record's position in its source file. Rows with neither go to chunk 0.
ORDER_COLUMNS = ("line_no", "record_no")


def read_alignments(
    spark: SparkSession,
    path: str,
    schema: StructType | str = SCHEMAS["alignments"],
    samples: Collection[str] | None = None,
) -> DataFrame:
    """Read an alignment table of any layout, optionally filtered to `samples` with partition pruning."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = spark.read.schema(schema).parquet(path)
    if samples is not None:
        records = records.filter(col("sample_id").isin(list(samples)))
        if FOLDER_COLUMN in records.columns:
            records = records.filter(
                col(FOLDER_COLUMN).isin(
                    [
                        folder
                        for sample in samples
                        for folder in _get_candidate_folders(sample)
                    ]
                )
            )
    return records.select(*schema.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partitions: Collection[tuple[str, int | None]],
) -> DataFrame:
    """Read the given (sample, chunk) partitions without listing the others. A chunk of None selects all chunks.

    Shared partitions are read in full, including rows from other samples.
    """
    partition_keys = {
        (folder, chunk)
        for sample, chunk in partitions
        for folder in _get_candidate_folders(sample)
    }
    relative_paths = [
        format_partition_name(spark, FOLDER_COLUMN, folder)
        + ("" if chunk is None else f"/{CHUNK_COLUMN}={chunk}")
        for folder, chunk in partition_keys
    ]
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(
        *map(literal_path, find_existing_paths(spark, path, relative_paths))
    )


def get_order_columns(rows: DataFrame) -> list[str]:
    return [name for name in ORDER_COLUMNS if name in rows.columns]


def chunk_partition_expr(rows: DataFrame) -> Column:
    """Return an expression for each row's chunk partition."""
    return coalesce(
        *(
            position_bin(column, RECORDS_PER_STRETCH)
            for column in get_order_columns(rows)
        ),
        lit(0),
    ).alias(CHUNK_COLUMN)


def publish_by_sample(rows: DataFrame, path: str, depths: DataFrame) -> DataFrame:
    """Overwrite the table with `rows` and read it back.

    The counts `n` in `depths` sum to the approximate row count per `sample_id`, and determine whether low-depth samples
    share folders. If they don't, no shuffle happens here, so rows should already be grouped by source file.
    """
    high_depth_samples = _find_high_depth_samples(depths)
    partitioned = (
        _assign_partitions(rows)
        if high_depth_samples is None
        else _repartition_into_shared_folders(rows, high_depth_samples)
    )
    write_result(partitioned, path, "parquet", by=[FOLDER_COLUMN, CHUNK_COLUMN])
    return read_alignments(rows.sparkSession, path, rows.schema)


def publish_quarantined_rows(rows: DataFrame, path: str) -> DataFrame:
    """Materialize rows whose counts aren't known in advance, then write them with `publish_by_sample`."""
    rows = materialize(rows)
    return publish_by_sample(rows, path, rows.select("sample_id", lit(1).alias("n")))


def append_by_sample(rows: DataFrame, path: str) -> None:
    """Append `rows` to a table, partitioned by sample and chunk."""
    _assign_partitions(rows).write.mode("append").partitionBy(
        FOLDER_COLUMN, CHUNK_COLUMN
    ).parquet(path)


def replace_samples(records: DataFrame, path: str) -> None:
    """Replace all rows of the samples in `records`, leaving unrelated partitions untouched.

    Dynamic partition overwrite only replaces partitions that receive rows, so the new records are distributed across
    all of their sample's existing chunks. Raises ValueError before writing if there are too few to cover every chunk.
    Other samples in a shared partition are rewritten unchanged.
    """
    keys = [FOLDER_COLUMN, CHUNK_COLUMN]
    shared_rows = _read_shared_partitions(records.sparkSession, path)
    existing_partitions = _list_dedicated_partitions(records.sparkSession, path)
    if shared_rows is not None:
        replaced_ids = materialize(records.select("sample_id").distinct())
        shared_partitions = materialize(
            shared_rows.select("sample_id", *keys)
            .distinct()
            .join(replaced_ids, "sample_id")
        )
        existing_partitions = existing_partitions.unionByName(shared_partitions)
    partitioned = _assign_to_existing_partitions(records, existing_partitions, path)
    if shared_rows is not None:
        affected_rows = join_dimension(
            shared_rows, shared_partitions.select(*keys).distinct(), keys
        )
        retained_rows = materialize(
            affected_rows.join(replaced_ids, "sample_id", "left_anti")
        )
        partitioned = partitioned.unionByName(retained_rows, allowMissingColumns=True)
    sorted_rows = _sort_within_partitions(partitioned.hint("rebalance", *keys))
    write_result(sorted_rows, path, "parquet", keys, partitionOverwriteMode="dynamic")


def _assign_to_existing_partitions(
    records: DataFrame, existing_partitions: DataFrame, path: str
) -> DataFrame:
    """Hash records across their sample's existing partitions, defaulting to chunk 0 of its dedicated folder."""
    sample_partitions = existing_partitions.groupBy("sample_id").agg(
        collect_set(struct(FOLDER_COLUMN, CHUNK_COLUMN)).alias("had")
    )
    has_non_default_partition = exists(
        "had",
        lambda partition: (partition[FOLDER_COLUMN] != _folder())
        | (partition[CHUNK_COLUMN] > 0),
    )
    sample_partitions = materialize(sample_partitions.filter(has_non_default_partition))
    partition = get(
        sort_array("had"),
        pmod(xxhash64("qname", "flag", "pos"), size("had")).cast("int"),
    )
    partitioned = join_dimension(
        records, sample_partitions, ["sample_id"], "left"
    ).withColumns(
        {
            FOLDER_COLUMN: coalesce(partition[FOLDER_COLUMN], _folder()),
            CHUNK_COLUMN: zeroifnull(partition[CHUNK_COLUMN]),
        }
    )
    if not sample_partitions.isEmpty():
        partition_counts = partitioned.groupBy("sample_id", "had").agg(
            count_distinct(FOLDER_COLUMN, CHUNK_COLUMN).alias("n_filled")
        )
        if underfilled := partition_counts.filter(
            col("n_filled") < size("had")
        ).first():
            n_existing = len(underfilled.had)
            raise ValueError(
                f"Too few records to replace all {n_existing} stretches of sample {underfilled.sample_id} in {path}"
            )
    return partitioned.select(*records.columns, FOLDER_COLUMN, CHUNK_COLUMN)


def _list_dedicated_partitions(spark: SparkSession, path: str) -> DataFrame:
    """List the partitions in dedicated sample folders with their `sample_id`, without opening any files."""
    make_folder(spark, path)
    files = spark.read.load(path, "binaryFile")
    if CHUNK_COLUMN not in files.columns:
        return create_literal_df(
            spark, [], f"sample_id string, {FOLDER_COLUMN} string, {CHUNK_COLUMN} int"
        )
    sample_id = substr(FOLDER_COLUMN, lit(len(FOLDER_PREFIX) + 1)).alias("sample_id")
    return files.filter(col(FOLDER_COLUMN).startswith(FOLDER_PREFIX)).select(
        sample_id, FOLDER_COLUMN, CHUNK_COLUMN
    )


def _read_shared_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the shared folders with all data and partition columns, or return None if the table has none."""
    folders = find_existing_paths(
        spark,
        path,
        (
            f"{FOLDER_COLUMN}={SHARED_PREFIX}{bucket}"
            for bucket in range(NUM_SHARED_FOLDERS)
        ),
    )
    reader = spark.read.options(basePath=path, mergeSchema=True)
    return reader.parquet(*map(literal_path, folders)) if folders else None


def _find_high_depth_samples(depths: DataFrame) -> DataFrame | None:
    """Return the samples large enough for a dedicated folder, or None if the rest are too few to need bucketing."""
    totals = materialize(depths.groupBy("sample_id").agg(F.sum("n").alias("n")))
    n_samples, n_rows = totals.agg(count("*"), zeroifnull(F.sum("n"))).first()
    if n_samples <= NUM_SHARED_FOLDERS + n_rows // RECORDS_PER_OWN_FOLDER:
        return None
    return totals.filter(col("n") >= RECORDS_PER_OWN_FOLDER).select("sample_id")


def _folder() -> Column:
    return concat(lit(FOLDER_PREFIX), "sample_id")


def _shared_folder() -> Column:
    return concat(
        lit(SHARED_PREFIX),
        (crc32(col("sample_id").cast("binary")) % NUM_SHARED_FOLDERS).cast("string"),
    )


def _get_candidate_folders(sample: str) -> tuple[str, str]:
    """Return a sample's dedicated and shared folder names, matching `_folder` and `_shared_folder`."""
    return (
        FOLDER_PREFIX + sample,
        f"{SHARED_PREFIX}{zlib.crc32(sample.encode()) % NUM_SHARED_FOLDERS}",
    )


def _assign_partitions(rows: DataFrame) -> DataFrame:
    return _sort_within_partitions(
        rows.select("*", _folder().alias(FOLDER_COLUMN), chunk_partition_expr(rows))
    )


def _repartition_into_shared_folders(rows: DataFrame, deep: DataFrame) -> DataFrame:
    """Rebalance rows by output partition to limit the file count. Only samples in `deep` keep dedicated folders."""
    joined = join_dimension(
        rows, deep.withColumn(FOLDER_COLUMN, _folder()), ["sample_id"], "left"
    )
    partitioned = joined.select(
        *rows.columns,
        coalesce(FOLDER_COLUMN, _shared_folder()).alias(FOLDER_COLUMN),
        chunk_partition_expr(rows),
    )
    return _sort_within_partitions(
        partitioned.hint("rebalance", FOLDER_COLUMN, CHUNK_COLUMN)
    )


def _sort_within_partitions(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(
        FOLDER_COLUMN, CHUNK_COLUMN, "sample_id", *get_order_columns(rows)
    )
