"""Streaming file sources, including replay of a stored table as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from fraglens.sources.storage import count_files
from fraglens.workspace import create_staging_folder

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3

# By default Spark ignores files a week older than the newest it has seen. Raise the limit to include late arrivals.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from new Parquet files in `folder` or its partitions, using an explicit schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return (
        reader.option("maxFileAge", _MAX_FILE_AGE).parquet(folder).select(*schema.names)
    )


def stream_file_paths(
    spark: SparkSession,
    folder: str,
    suffix: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the `path` of each new file in `folder` that ends with `suffix`, without opening the file."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    options = {
        "pathGlobFilter": f"*{suffix}",
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return reader.load(folder, **options).select("path")


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a stored table in about `n_batches` micro-batches to backfill a streaming job's tables.

    A batch consists of whole files. A table with enough files is streamed in place; otherwise its rows are first
    distributed round-robin across staging files. No streaming job in this package depends on input order.
    """
    df = spark.read.schema(schema).parquet(path)
    if count_files(df) < max(n_batches, 2):
        path = f"{create_staging_folder(spark)}/deliveries"
        batched = df.withColumn("delivery", monotonically_increasing_id() % n_batches)
        batched.write.partitionBy("delivery").parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark, path, schema, max(math.ceil(count_files(df) / n_batches), 1)
    )
