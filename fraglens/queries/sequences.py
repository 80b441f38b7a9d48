"""End motifs and base composition."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators import composition, motifs
from fraglens.plans import extraction
from fraglens.queries import _study_folder as folder
from fraglens.workspace import new_folder


def extract_end_motifs(spark: SparkSession, tables: str) -> DataFrame:
    """Count 4-mer start and end motifs per sample and write the counts as sectioned files."""
    return extraction.publish_end_motifs(
        folder.alignments(spark, tables), new_folder(spark, "end-motifs")
    )


def motif_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """List each motif in the cohort with its total count, spread and rank, showing which are selected as features."""
    return motifs.build_motif_vocabulary(
        motifs.motif_counts(folder.alignments(spark, tables))
    )


def variable_length_motifs(spark: SparkSession, tables: str) -> DataFrame:
    """Count end motifs of 2-6 bp per sample, with and without a Q20 quality filter on every base."""
    return motifs.count_motifs_by_length(folder.alignments(spark, tables))


def fragment_motif_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fragment count and mean fragment length for each start/end motif pair."""
    return motifs.count_motif_pairs(folder.alignments(spark, tables))


def approx_frequent_motifs(spark: SparkSession, tables: str) -> DataFrame:
    """Find 8-mer motifs with a frequency of at least 0.05% on their side, as candidates for longer motif features."""
    return motifs.find_frequent_motifs(folder.alignments(spark, tables))


def motif_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each motif's enrichment at read starts relative to its background frequency across all read positions."""
    return composition.compute_motif_enrichment(folder.alignments(spark, tables))


def motif_position_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the top 20 motifs per side by read position, to distinguish cleavage preference from base composition."""
    return composition.compute_motif_position_profile(folder.alignments(spark, tables))


def dinucleotide_composition(spark: SparkSession, tables: str) -> DataFrame:
    """Compute GC content and the frequencies of all 16 dinucleotides in each sample's reads."""
    return composition.dinucleotide_composition(folder.alignments(spark, tables))
