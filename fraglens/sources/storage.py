"""File utilities built on the session's Hadoop file systems. None of them delete files."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    lit,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from fraglens.workspace import resolve_hadoop_path

COMMIT_MARKER = "_SUCCESS"

# Matches part files, partition folders and the staging folders of a write.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d|\w+=|_temporary|__magic|\.spark-staging")


def is_parquet(path: str) -> bool:
    """Return True if `path` ends in `.parquet`. All other inputs are treated as raw files."""
    return path.rstrip("/").endswith(".parquet")


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def format_partition_name(spark: SparkSession, column: str, value: object) -> str:
    """Return the folder name that Spark uses for the given partition column and value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, str(value))


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the full paths of the relative `names` that exist in `folder`, without listing the folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [
        f"{folder}/{name}"
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def fingerprint_result(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when a result is removed or rewritten, or its file count or size changes."""
    if not is_committed(spark, folder):
        return "absent"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    marker_path = hadoop_path.suffix(f"/{COMMIT_MARKER}")
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(marker_path).getModificationTime()}"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return True if `folder` contains the commit marker of a successful Spark write."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{COMMIT_MARKER}")
    return fs.exists(marker_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return True if `path` is missing, is empty, or holds the output of a committed or interrupted Spark write."""
    return is_committed(spark, path) or all(
        map(_SPARK_OUTPUT_PATTERN.match, list_child_names(spark, path))
    )


def write_metadata(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small metadata file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> str | None:
    """Return the text written by `write_metadata`, or None if the file doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint_listing(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed, resized or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def source_file_name() -> Column:
    """Return the name of the file that each row was read from."""
    return _url_decode("_metadata.file_name")


def _url_decode(name: Column | str) -> Column:
    """Decode a file name, which Spark reports percent-encoded."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def count_files(scan: DataFrame) -> int:
    """Count the input files of a scan. The file listing stays in the JVM."""
    return len(scan._jdf.inputFiles())


def with_empty_files(files: DataFrame, scan: DataFrame) -> DataFrame:
    """Add a row of nulls for each empty file, which a scan skips but still includes in its file listing.

    The listing is sent directly from the JVM to the executors, keeping it out of Python and the query plan.
    """
    spark = scan.sparkSession
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan._jdf.inputFiles())
    uris = spark._jsc.parallelize(
        getattr(spark._jvm, "scala.collection.JavaConverters").seqAsJavaList(
            input_files
        )
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), string_encoder).toDF(), spark
    )
    file_names = listing.select(
        _url_decode(substring_index("value", "/", -1)).alias("file_name")
    ).distinct()
    return file_names.join(files, "file_name", "left")
