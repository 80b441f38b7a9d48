"""Jobs that publish results for downstream tools that expect legacy column headers."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit, struct
from pyspark.sql.types import StringType

from fraglens.operators.matrix import (
    FeatureSettings,
    materialize_read_aggregates,
    merge_feature_families,
)
from fraglens.operators.motifs import build_motif_matrix
from fraglens.plans import layout, results
from fraglens.plans.extraction import split_summary_by_family, write_cohort_summary
from fraglens.plans.ingest import read_labels
from fraglens.sources.alignments import read_alignments
from fraglens.sources.matrix import write_feature_matrix, read_matrix
from fraglens.sources.stage_files import INSERT_SUMMARY
from fraglens.workspace import run_concurrently, staging


@staging()
def publish_legacy_tables(
    spark: SparkSession,
    alignments: str,
    sheet: str,
    predictions: str,
    matrix: str,
    output: str,
    combinations: str | None = None,
) -> DataFrame:
    """Publish the insert-size summary, the combined matrix and each logged study's results with legacy headers.

    `matrix` provides the feature names for the logged studies. Returns the written tables, read back in long format.
    """

    def publish_features() -> None:
        summary, counts = materialize_read_aggregates(
            read_alignments(spark, alignments), FeatureSettings()
        )
        write_cohort_summary(
            split_summary_by_family(summary)[INSERT_SUMMARY],
            INSERT_SUMMARY,
            output,
            legacy_headers=True,
        )
        combined_matrix = merge_feature_families(
            summary, build_motif_matrix(counts, summary)
        ).labelled(read_labels(spark, sheet))
        write_feature_matrix(
            combined_matrix, f"{output}/{layout.FEATURE_MATRIX}", legacy_headers=True
        )

    publish_results = partial(
        results.rebuild_legacy_results, spark, predictions, matrix, output, combinations
    )
    run_concurrently(spark, publish_features, publish_results)
    return read_legacy_tables(spark, output)


def read_legacy_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three legacy tables with the library's readers and return one row per cell, as text or a number."""
    sizes_df = read_matrix(
        spark, f"{folder}/{layout.INSERT_SIZE_SUMMARY}", " "
    ).to_columns()
    features_df = read_matrix(spark, f"{folder}/{layout.FEATURE_MATRIX}").to_columns()
    metrics_df = results.read_classification(spark, f"{folder}/{layout.CLASSIFICATION}")
    legacy_columns = [
        col(name).alias(legacy)
        for name, legacy in results.LEGACY_CLASSIFICATION_HEADER.items()
    ]
    tables = {
        layout.INSERT_SIZE_SUMMARY: sizes_df.select("sample_id", "*"),
        layout.FEATURE_MATRIX: features_df.select("sample_id", "*"),
        layout.CLASSIFICATION: metrics_df.select(
            concat_ws("/", "study_id", "classifier"), *legacy_columns
        ),
    }
    return reduce(
        DataFrame.union,
        (_unpivot_table(name.partition(".")[0], df) for name, df in tables.items()),
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot `df`, keyed by its first column. Columns are selected by position, as names may differ only in case."""
    fields = df.schema.fields[1:]

    def build_cell(position: int, name: str, is_text: bool) -> Column:
        text_sql, number_sql = (
            (f"nullif(_{position}, '')", "NULL")
            if is_text
            else ("NULL", f"_{position}")
        )
        metadata = lit(position).alias("column_no"), lit(name).alias("column_name")
        return struct(
            *metadata,
            expr(f"string({text_sql}) AS text_value"),
            expr(f"double({number_sql}) AS number_value"),
        )

    cells = [
        build_cell(i, field.name, field.dataType == StringType())
        for i, field in enumerate(fields, start=1)
    ]
    positional_df = df.toDF("row_key", *(f"_{i}" for i in range(1, len(fields) + 1)))
    return positional_df.select(
        lit(table_name).alias("table_name"), "row_key", inline(array(*cells))
    )
