"""Read and write feature matrices and cohort summaries, with one row per sample and one column per feature."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fraglens.features import (
    NON_FEATURE_COLUMNS,
    FeatureMatrix,
    get_output_feature_names,
)
from fraglens.sources.delimited import (
    has_one_row_per_line,
    read_csv_strict,
    read_header,
    require_columns,
)
from fraglens.sources.sinks import write_csv
from fraglens.sources.storage import is_parquet
from fraglens.workspace import materialize


def read_matrix(spark: SparkSession, path: str, separator: str = ",") -> FeatureMatrix:
    """Read a matrix from Parquet or delimited text.

    Text is read without schema inference: `sample_id` and `disease_status` are strings, and all other columns doubles.
    """
    if is_parquet(path):
        return FeatureMatrix.from_columns(spark.read.parquet(path))
    header = read_header(spark, path, separator)
    require_columns(path, header, ["sample_id"])
    fields = [
        StructField(name, StringType() if name in NON_FEATURE_COLUMNS else DoubleType())
        for name in header
    ]
    rows = read_csv_strict(
        spark,
        path,
        StructType(fields),
        separator,
        in_splits=has_one_row_per_line(spark, path),
    )
    return FeatureMatrix.from_columns(rows)


def write_feature_matrix(
    matrix: FeatureMatrix, path: str, legacy_headers: bool = False
) -> FeatureMatrix:
    """Write a matrix as CSV, sorted by sample, and return it with its output feature names and truncated lineage."""
    matrix = FeatureMatrix(
        get_output_feature_names(matrix.features, legacy_headers), matrix.rows
    )
    rows = materialize(matrix.rows)
    write_csv(matrix.with_rows(rows.orderBy("sample_id")).to_columns(), path)
    return matrix.with_rows(rows)
