"""Sequencing quality checks and downsampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fraglens.operators import read_qc, samples
from fraglens.plans import ingest
from fraglens.queries import _study_folder as folder
from fraglens.sources.tables import table_path
from fraglens.workspace import new_folder


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the sequenced samples that are cases, controls or excluded under each of the three labelling rules."""
    sample_ids_df = folder.alignments(spark, tables).select("sample_id").distinct()
    return samples.class_counts(sample_ids_df, folder.labels(spark, tables))


def read_filter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records per sample that remain after each feature extraction filter."""
    return read_qc.compute_filter_funnel(folder.alignments(spark, tables))


def mate_pair_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each read name in a sample has one left and one right mate, which counting by left mate assumes."""
    return read_qc.check_mates(folder.alignments(spark, tables))


def approx_distinct_fragments(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each sample's distinct fragment count and duplication rate to detect missed deduplication."""
    return read_qc.estimate_distinct_fragments(folder.alignments(spark, tables))


def downsample_read_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample all samples to the median depth, preserving read pairs, and count records per retained read name."""
    downsampled_df = ingest.downsample_alignments(
        spark, table_path(tables, "alignments"), new_folder(spark, "downsampled")
    )
    return downsampled_df.groupBy("sample_id", "qname").agg(
        count("*").alias("n_records")
    )
