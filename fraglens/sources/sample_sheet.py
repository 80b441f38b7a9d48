"""Reader for the sample metadata sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraglens.sources.delimited import read_csv, require_columns
from fraglens.sources.storage import is_parquet
from fraglens.sources.tables import read_with_schema

REQUIRED_COLUMNS = ("run", "disease_status")
OPTIONAL_COLUMNS = ("age", "tissue", "site", "note")

# Sheets are entered manually, so age is read as a string. A value like 'n/a' becomes null instead of failing the job.
_CSV_SCHEMA = "row_id bigint, run string, disease_status string, age string, tissue string, site string, note string"


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sample sheet from CSV or Parquet. `row_id` defines row order and defaults to file order for CSV.

    Raises ValueError if the run or status column is missing.
    """
    if is_parquet(path):
        actual_columns = [name.lower() for name in spark.read.parquet(path).columns]
        require_columns(path, actual_columns, ["row_id", *REQUIRED_COLUMNS])
        return read_with_schema(spark, path, "sample_sheet")
    sheet = read_csv(
        spark, path, _CSV_SCHEMA, optional=OPTIONAL_COLUMNS, row_number="row_id"
    )
    return sheet.withColumn("age", col("age").try_cast("int"))
