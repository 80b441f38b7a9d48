"""Fragment length analyses. A fragment is a properly paired record with a positive `tlen`, which is its length."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators import insert_sizes
from fraglens.plans import extraction
from fraglens.queries import _study_folder as folder
from fraglens.workspace import new_folder


def extract_insert_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the length of each fragment and write one list per sample."""
    return extraction.publish_insert_sizes(
        folder.alignments(spark, tables), new_folder(spark, "insert-sizes")
    )


def insert_size_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact mean, median, standard deviation, min, max, quartiles and count of insert sizes per sample."""
    output = new_folder(spark, "insert-summary")
    return extraction.publish_insert_summary(
        folder.alignments(spark, tables), output, per_sample=False
    )


def insert_size_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, proportion and cumulative distribution of observed fragment lengths per sample."""
    return insert_sizes.compute_size_distribution(
        insert_sizes.count_fragments_by_size(folder.alignments(spark, tables))
    )


def class_insert_size_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pooled and sample-averaged length distributions per class. Averaging avoids sequencing depth bias."""
    counts_df = insert_sizes.count_fragments_by_size(folder.alignments(spark, tables))
    return insert_sizes.compute_class_size_distribution(
        counts_df, folder.read_sample_classes(spark, tables)
    )


def approx_insert_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate five fragment length percentiles per sample, with a relative rank error of at most 0.001."""
    return insert_sizes.estimate_percentiles(folder.alignments(spark, tables))
