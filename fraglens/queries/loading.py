"""Data ingestion and the end-to-end study pipeline."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.plans import incremental, ingest, study
from fraglens.sources.tables import table_path
from fraglens.workspace import new_folder


def study_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full pipeline from SAM ingestion to the final metrics for both classifiers."""
    return study.run_study(
        spark,
        table_path(tables, "sam_lines"),
        table_path(tables, "sample_sheet"),
        new_folder(spark, "study"),
        combinations=table_path(tables, "feature_combinations"),
    )


def sam_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest SAM lines as typed records, each with its source file, line number and sample ID."""
    return ingest.ingest_sam(
        spark, table_path(tables, "sam_lines"), new_folder(spark, "sam-ingest")
    )


def sam_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine SAM lines that are neither headers nor valid records, with a rejection reason to report upstream."""
    return ingest.validate_sam(
        spark, table_path(tables, "sam_lines"), new_folder(spark, "sam-quarantine")
    )


def bam_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest BAM files as typed records numbered in file order, skipping corrupt files."""
    return ingest.ingest_bam(
        spark, table_path(tables, "bam_files"), new_folder(spark, "bam-ingest")
    )


def sample_sheet_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the latest sample sheet entry and label for each run, flagging runs with conflicting statuses."""
    return ingest.load_sample_sheet(
        spark, table_path(tables, "sample_sheet"), new_folder(spark, "labels")
    )


def upsert_redelivered_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Store the sequenced cohort, upsert the new delivery into it and return the merge result for each sample."""
    store_path = new_folder(spark, "cohort-store")
    incremental.store_cohort(spark, table_path(tables, "alignments"), store_path)
    return incremental.merge_delivery(
        spark, table_path(tables, "sam_lines"), store_path
    ).select(
        "sample_id",
        "action",
        "n_records_before",
        "n_records",
        "n_fragments",
        "insert_mean",
        "cpg_meth_rate",
    )
