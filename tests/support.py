"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraglens.features import FeatureMatrix
from fraglens.sources.tables import RECORD_FIELDS, SCHEMAS

DEFAULT_RECORD = {
    "sample_id": "S",
    "qname": "read",
    "flag": 99,
    "rname": "chr21",
    "pos": 1_000,
    "mapq": 42,
    "cigar": "8M",
    "rnext": "=",
    "pnext": 1_100,
    "tlen": 150,
    "seq": "ACGTACGT",
    "qual": "FFFFFFFF",
    "tags": [],
    "sequenced_at": datetime(2025, 3, 1),
}


def make_record(**overrides) -> dict:
    """Build an alignment record for a properly paired left mate, with the given field overrides."""
    return DEFAULT_RECORD | overrides


def make_sam_line(**overrides) -> str:
    """Format `make_record(**overrides)` as a SAM line."""
    *mandatory_fields, tags = (make_record(**overrides)[name] for name in RECORD_FIELDS)
    return "\t".join([*map(str, mandatory_fields), *tags])


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named study table. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def alignments(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return table(spark, "alignments", records)


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> str:
    """Write a single Parquet file with the schema of the named study table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def read_output_text(output_dir: Path | str) -> str:
    """Read and concatenate all part files in a Spark output directory."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def get_file_mtimes(output_dir: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(output_dir).rglob("part-*")}


def make_matrix_table(
    values: np.ndarray,
    statuses: Sequence[str | None],
    names: Sequence[str] | None = None,
) -> pa.Table:
    """Build a wide feature matrix with sample IDs s0000, s0001 and so on."""
    names = names or [f"f{i}" for i in range(values.shape[1])]
    return pa.table(
        {
            "sample_id": pa.array(
                [f"s{i:04d}" for i in range(len(values))], pa.string()
            ),
            **dict(zip(names, values.T, strict=True)),
            "disease_status": pa.array(statuses, pa.string()),
        }
    )


def matrix(
    spark: SparkSession,
    values: np.ndarray,
    statuses: Sequence[str | None],
    names: Sequence[str] | None = None,
) -> FeatureMatrix:
    return FeatureMatrix.from_columns(
        spark.createDataFrame(
            make_matrix_table(np.array(values, float), statuses, names)
        )
    )


def make_synthetic_cohort(
    n_samples: int, shifts: Sequence[float], seed: int = 0
) -> tuple[np.ndarray, list[str]]:
    """Return normally distributed features on different scales, along with disease statuses.

    `shifts` gives each feature's offset of the case mean from the control mean, in standard deviations.
    """
    rng = np.random.default_rng(seed)
    is_case = rng.permutation(n_samples) < 0.45 * n_samples
    unscaled = rng.normal(size=(n_samples, len(shifts))) + np.outer(is_case, shifts)
    scales = 10.0 ** rng.integers(-3, 5, len(shifts))
    return (unscaled + 20) * scales, ["als" if case else "ctrl" for case in is_case]


def reference_logistic_probabilities(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Predict probabilities for `x_test` with L2-regularized logistic regression.

    The model is fitted on standardized `x_train` using batch gradient descent.
    """
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    train_design, test_design = (
        np.c_[np.ones(len(x)), (x - x_train.mean(axis=0)) / scale]
        for x in (x_train, x_test)
    )
    weights = np.zeros(train_design.shape[1])
    learning_rate = 1 / (np.linalg.norm(train_design, 2) ** 2 / 4 + 1)
    for _ in range(10_000):
        weights -= learning_rate * (
            (1 / (1 + np.exp(-train_design @ weights)) - y_train) @ train_design
            + np.r_[0, weights[1:]]
        )
    return 1 / (1 + np.exp(-test_design @ weights))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, optionally selecting only `columns`."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = arrow_table.select(columns) if columns else arrow_table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns), strict=True),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error can't change the order."""
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    comparable = [
        (index, str(value) if isinstance(value, list) else value)
        for index, value in exact_values
    ]
    return comparable, [value for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(
            found, wanted, rel_tol=1e-7, abs_tol=1e-12 if 0 in (found, wanted) else 0
        )
    return found == wanted


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a study directory."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()
