"""Output writers. Each result is a folder of part files that Spark commits as a whole and a rerun overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraglens.sources.storage import is_replaceable
from fraglens.workspace import materialize

# Escape quotes inside a field by doubling them. There is no other escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_result(
    rows: DataFrame,
    path: str,
    file_format: str,
    by: Sequence[str] = (),
    **options: object,
) -> None:
    """Overwrite `path` with `rows`, partitioned on the `by` columns, and write a commit marker.

    Raises FileExistsError rather than overwrite anything that Spark didn't write, such as archived stage files.
    """
    if not is_replaceable(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that no job wrote there; choose another output folder"
        )
    default_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    rows.write.save(
        path, file_format, "overwrite", list(by) or None, **(default_options | options)
    )


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame that reads them back."""
    write_result(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", by: Sequence[str] = ()
) -> None:
    """Write RFC 4180 CSV with a header. Nulls are written as empty fields, and empty strings are quoted."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    write_result(
        rows,
        path,
        "csv",
        by,
        sep=separator,
        header=True,
        **whitespace_options,
        **CSV_QUOTING,
    )


def write_and_reload_csv(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows`, write them as CSV and return them with their lineage truncated."""
    rows = materialize(rows)
    write_csv(rows, path)
    return rows
