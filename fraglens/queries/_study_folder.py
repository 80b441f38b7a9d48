"""Readers for the input tables shared across analyses."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.features import FeatureMatrix
from fraglens.operators.samples import select_comparison_samples, get_latest_entries
from fraglens.sources.matrix import read_matrix
from fraglens.sources.tables import read_table, table_path


def alignments(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "alignments")


def labels(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_entries(read_table(spark, tables, "sample_sheet"))


def read_sample_classes(spark: SparkSession, tables: str) -> DataFrame:
    return select_comparison_samples(labels(spark, tables))


def regions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "genome_regions")


def matrix(spark: SparkSession, tables: str) -> FeatureMatrix:
    return read_matrix(spark, table_path(tables, "cohort_features"))
