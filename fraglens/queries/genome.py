"""Analyses of fragment positions and coverage across the genome."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators import coverage, nucleosomes, positions, significance
from fraglens.plans import extraction
from fraglens.queries import _study_folder as folder
from fraglens.sources import sam
from fraglens.sources.tables import read_table
from fraglens.workspace import materialize, new_folder


def position_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Count fragment starts per sample and 1 Mb window, regardless of contig, and write the counts as bin files."""
    return extraction.publish_position_bins(
        folder.alignments(spark, tables), new_folder(spark, "position-bins")
    )


def position_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count each sample's fragment starts per third of chromosome 21's length, regardless of contig."""
    return extraction.publish_position_summary(
        folder.alignments(spark, tables), new_folder(spark, "positions")
    )


def fragment_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each fragment's start and end positions, their windows and the chromosome third containing the start."""
    return positions.fragment_intervals(folder.alignments(spark, tables))


def fragment_strand_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Count fragments per sample, 1 Mb window and strand of origin to detect strand-biased fragmentation."""
    return positions.count_fragments_by_strand_and_bin(folder.alignments(spark, tables))


def contig_region_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count fragment starts per third of each contig in the SAM files, using the lengths in each file's header."""
    lines_df = sam.filter_sam_lines(read_table(spark, tables, "sam_lines"))
    return positions.contig_region_counts(
        sam.parse_valid_records(lines_df),
        materialize(sam.parse_contig_lengths(lines_df)),
    )


def bin_class_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Run a case/control t-test on fragment density for each contig and 1 Mb window."""
    counts_df = positions.bin_counts(folder.alignments(spark, tables), by_contig=True)
    return significance.run_window_density_tests(
        counts_df, folder.read_sample_classes(spark, tables)
    )


def mappability_normalized_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize coverage per sample and window by the value expected from sample depth and window mappability."""
    counts_df = positions.bin_counts(folder.alignments(spark, tables), by_contig=True)
    return positions.normalize_by_mappability(
        counts_df, read_table(spark, tables, "genome_bins")
    )


def gene_fragment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count overlapping fragments and fragment starts per sample and gene, as raw counts and counts per million."""
    return coverage.count_fragments_per_gene(
        folder.alignments(spark, tables), folder.regions(spark, tables)
    )


def fragment_coverage_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a run-length encoded per-base coverage track for each sample."""
    return coverage.compute_coverage_runs(folder.alignments(spark, tables))


def binding_site_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count fragment midpoints within 1 kb of each factor's binding sites, per class and 10 bp bin."""
    alignments_df = folder.alignments(spark, tables)
    classes_df = folder.read_sample_classes(spark, tables)
    return coverage.compute_binding_site_profile(
        alignments_df, folder.regions(spark, tables), classes_df
    )


def nucleosome_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Call nucleosomes from fragment midpoint peaks for cases and controls, and compute their spacing."""
    return nucleosomes.call_nucleosomes(
        folder.alignments(spark, tables), folder.read_sample_classes(spark, tables)
    )


def panel_nucleosome_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Call nucleosomes per class at the panel loci, where depth is high enough to resolve them individually."""
    return nucleosomes.call_nucleosomes(
        read_table(spark, tables, "panel_alignments"),
        folder.read_sample_classes(spark, tables),
    )
