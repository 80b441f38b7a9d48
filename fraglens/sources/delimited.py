"""Read comma- and space-delimited files with a header, matching columns by name to an explicit schema."""

import csv
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
)
from pyspark.sql.types import StringType, StructField, StructType

from fraglens.sources.sinks import CSV_QUOTING

# With a null marker that never occurs in the data, Spark reads an empty field as null and a quoted empty field as ''.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


def read_header(spark: SparkSession, path: str, separator: str = ",") -> list[str]:
    first_row = spark.read.text(path).first()
    return (
        next(csv.reader([first_row.value], delimiter=separator), [])
        if first_row
        else []
    )


def has_one_row_per_line(spark: SparkSession, path: str) -> bool:
    """Check that there are no multiline quoted fields, which would leave a line with an odd number of quotes."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path).filter(n_quotes % 2 == 1).count() == 0


def read_csv_strict(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    in_splits: bool = False,
) -> DataFrame:
    """Read files whose columns match `schema` exactly. A header mismatch or malformed row fails the job.

    Quoted fields may contain line breaks, so files are not split by default. `in_splits` enables input splits, which
    requires one row per line. Any partition columns come after the `schema` columns.
    """
    # Spark can't resolve column names that differ only in case, as motif names may, so read those files by position.
    by_position = (
        len({name.lower() for name in schema.names}) < len(schema) or "" in schema.names
    )
    positional_schema = StructType(
        [
            StructField(f"field_{index}", field.dataType)
            for index, field in enumerate(schema)
        ]
    )
    rows = spark.read.csv(
        path,
        schema=positional_schema if by_position else schema,
        enforceSchema=by_position,
        sep=separator,
        header=True,
        multiLine=not in_splits,
        nullValue=_UNUSED_NULL_MARKER,
        # Use the Python and C spellings. Spark's own 'NaN' and 'Infinity' are still accepted.
        nanValue="nan",
        positiveInf="inf",
        negativeInf="-inf",
        mode="FAILFAST",
        **CSV_QUOTING,
    )
    return rows.toDF(*schema.names, *rows.columns[len(schema) :])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Collection[str] = (),
    row_number: str | None = None,
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in `schema` by case-insensitive name, in any order. Extra columns are ignored.

    For duplicate column names, the first is used. Missing `optional` columns are filled with nulls. If the column
    named by `row_number` is missing, it is generated in file order, which requires a single input file. `synonyms`
    maps lowercase aliases to schema column names.
    """
    target_schema = StructType.fromDDL(schema)
    header = read_header(spark, path)
    normalized = [(synonyms or {}).get(name.lower(), name.lower()) for name in header]
    names = [
        name if normalized.index(name) == index else f"_repeat_{index}"
        for index, name in enumerate(normalized)
    ]
    require_columns(
        path,
        names,
        [name for name in target_schema.names if name not in {*optional, row_number}],
    )

    types = [
        target_schema[name].dataType if name in target_schema.names else StringType()
        for name in names
    ]
    rows = read_csv_strict(
        spark, path, StructType(list(map(StructField, header, types)))
    )
    rows = rows.toDF(*names, *rows.columns[len(names) :])
    if row_number and row_number not in names:
        if len(rows.inputFiles()) > 1:
            raise ValueError(
                f"{path} has several files, so it needs a column {row_number} to order its rows"
            )
        rows = rows.withColumn(row_number, monotonically_increasing_id() + 1)
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in rows.columns
    }
    return rows.withColumns(null_columns).select(
        *(col(field.name).cast(field.dataType) for field in target_schema)
    )


def require_columns(
    path: str, columns: Collection[str], required: Collection[str]
) -> None:
    if missing := [name for name in required if name not in columns]:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
