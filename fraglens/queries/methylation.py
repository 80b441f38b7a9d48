"""Methylation per sample, strand, window, site and region."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators import methylation, significance
from fraglens.plans import extraction
from fraglens.queries import _study_folder as folder
from fraglens.workspace import new_folder


def methylation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sample's methylation rate and call count in the CpG, CHG and CHH contexts."""
    return extraction.publish_methylation(
        folder.alignments(spark, tables), new_folder(spark, "methylation")
    )


def methylation_qc_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Return samples with no calls, under 40% CpG methylation or over 10% CHH methylation, along with their origin."""
    summary_df = methylation.summarize_methylation(folder.alignments(spark, tables))
    return methylation.flag_qc_failures(summary_df, folder.labels(spark, tables))


def strand_methylation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute methylation features per bisulfite strand, identified by read and genome conversion."""
    return methylation.summarize_methylation_by_strand(folder.alignments(spark, tables))


def bin_size_and_methylation(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize fragment length and CpG methylation per sample, contig and 1 Mb window."""
    return methylation.compute_window_profiles(folder.alignments(spark, tables))


def cpg_normalized_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize fragment counts per sample and 1 Mb window by CpG density, which biases fragmentation."""
    return methylation.normalize_by_cpg_density(folder.alignments(spark, tables))


def cpg_site_methylation(spark: SparkSession, tables: str) -> DataFrame:
    """Count methylated and unmethylated calls across the cohort at each covered CpG site."""
    return methylation.compute_site_methylation(
        methylation.extract_cpg_calls(folder.alignments(spark, tables))
    )


def region_methylation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sample's CpG methylation in the CpG islands, promoters and enhancers that overlap its calls."""
    calls_df = methylation.extract_cpg_calls(folder.alignments(spark, tables))
    return methylation.compute_region_methylation(
        calls_df, folder.regions(spark, tables)
    )


def differential_methylation(spark: SparkSession, tables: str) -> DataFrame:
    """Run a case/control t-test on each region's methylation, with Benjamini-Hochberg q-values."""
    return significance.run_region_methylation_tests(
        region_methylation(spark, tables), folder.read_sample_classes(spark, tables)
    )
