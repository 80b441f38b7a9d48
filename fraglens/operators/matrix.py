"""Build the feature matrix from reads and reshape it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, stddev_pop, when

from fraglens.features import (
    INSERT_SIZE_FEATURES,
    METHYLATION_FEATURES,
    POSITION_FEATURES,
    REGION_COUNTS,
    FeatureMatrix,
    feature_group,
)
from fraglens.functions.display import feature_title
from fraglens.functions.labels import comparison_class
from fraglens.functions.reads import CHR21_LENGTH, is_fragment, contig_third
from fraglens.functions.scalars import snap_to_zero
from fraglens.operators.insert_sizes import summarize_sizes
from fraglens.operators.methylation import (
    CALL_TOTALS,
    call_total_aggs,
    methylation_feature_columns,
    explode_records_with_calls,
)
from fraglens.operators.motifs import (
    MOTIF_LENGTH,
    TOP_MOTIFS,
    motif_counts,
    build_motif_matrix,
)
from fraglens.operators.positions import region_count_aggs
from fraglens.workspace import materialize_all


class FeatureSettings(NamedTuple):
    """Feature extraction settings: contig length (split into thirds), motif length and top motifs per side."""

    contig_length: int = CHR21_LENGTH
    motif_length: int = MOTIF_LENGTH
    motif_count: int = TOP_MOTIFS


def summarize_samples(
    alignments: DataFrame,
    contig_length: Column | int = CHR21_LENGTH,
    keys: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Compute insert-size, methylation and position features per sample (or other `keys`) in a single scan.

    Size statistics are null for samples without fragments.
    """
    is_fragment_record = col("is_record") & is_fragment()
    region = when(is_fragment_record, contig_third(col("pos"), contig_length))
    counts = (
        explode_records_with_calls(alignments)
        .withColumn("insert_size", when(is_fragment_record, col("tlen")))
        .groupBy(*keys, "insert_size")
        .agg(
            count("insert_size").alias("n"),
            *call_total_aggs(),
            *region_count_aggs(region)
        )
    )
    return (
        summarize_sizes(counts, keys, totals=[*CALL_TOTALS, *REGION_COUNTS])
        .withColumn("total_fragments", col("n_fragments"))
        .select(
            *keys,
            *INSERT_SIZE_FEATURES,
            *methylation_feature_columns(),
            *POSITION_FEATURES
        )
    )


def materialize_read_aggregates(
    alignments: DataFrame, settings: FeatureSettings
) -> list[DataFrame]:
    """Materialize and return the results of `summarize_samples` and `motif_counts`.

    The two scans run concurrently and share only the narrow key columns: one reads tags, the other sequences.
    """
    summary = summarize_samples(alignments, settings.contig_length)
    return materialize_all(summary, motif_counts(alignments, settings.motif_length))


def merge_feature_families(summary: DataFrame, motifs: FeatureMatrix) -> FeatureMatrix:
    """Merge insert-size, methylation, motif and position features for samples with at least one fragment."""
    merged = FeatureMatrix.side_by_side(
        FeatureMatrix.from_columns(summary.filter("n_fragments > 0")), motifs
    )
    return merged.select(
        [
            *INSERT_SIZE_FEATURES,
            *METHYLATION_FEATURES,
            *motifs.features,
            *POSITION_FEATURES,
        ]
    )


def build_matrix_from_reads(
    alignments: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> FeatureMatrix:
    """Build the full feature matrix for samples with fragments, using the cohort's most frequent motifs."""
    summary, counts = materialize_read_aggregates(alignments, settings)
    return merge_feature_families(
        summary, build_motif_matrix(counts, summary, settings.motif_count)
    )


def annotate_cells(matrix: FeatureMatrix) -> DataFrame:
    """Annotate each cell with its feature group, display name and the feature's mean in the sample's class."""
    keys = ["feature_no", "disease_status"]
    cells = matrix.spread().to_cells()
    # Small enough to broadcast: two rows per feature.
    class_means = (
        cells.filter(comparison_class().isNotNull())
        .groupBy(*keys)
        .agg(avg("value").alias("class_mean"))
    )
    return cells.join(broadcast(class_means), keys, "left").select(
        "sample_id",
        "feature",
        matrix.feature_of_cell(feature_group).alias("feature_group"),
        matrix.feature_of_cell(feature_title).alias("display_name"),
        "disease_status",
        "value",
        "class_mean",
    )


def standardize_cells(matrix: FeatureMatrix) -> DataFrame:
    """Compute z-scores for complete samples using the population standard deviation. Constant features become 0."""
    cells = matrix.complete().spread().to_cells()
    has_variance = F.min("value") < F.max("value")
    # Small enough to broadcast: one row per feature.
    scaling_stats = cells.groupBy("feature_no").agg(
        when(has_variance, avg("value"))
        .otherwise(F.min("value"))
        .alias("feature_mean"),
        when(has_variance, stddev_pop("value")).otherwise(1.0).alias("feature_scale"),
    )
    z_score = snap_to_zero((col("value") - col("feature_mean")) / col("feature_scale"))
    return cells.join(broadcast(scaling_stats), "feature_no").select(
        "sample_id", "feature", "feature_mean", "feature_scale", z_score.alias("z")
    )
