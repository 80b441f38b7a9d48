"""Jobs that extract the four feature families from an alignment table and publish their stage files."""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fraglens.features import FeatureMatrix, get_output_feature_names
from fraglens.functions.reads import CHR21_LENGTH
from fraglens.operators import insert_sizes, methylation, motifs, positions
from fraglens.operators.matrix import (
    FeatureSettings,
    materialize_read_aggregates,
    build_matrix_from_reads,
)
from fraglens.plans import layout
from fraglens.plans.ingest import read_labels
from fraglens.sources import stage_files
from fraglens.sources.alignments import read_alignments
from fraglens.sources.matrix import write_feature_matrix
from fraglens.sources.sinks import write_csv
from fraglens.sources.stage_files import SummarySpec
from fraglens.workspace import materialize, run_concurrently, staging


def write_cohort_summary(
    table: DataFrame, summary: SummarySpec, output: str, legacy_headers: bool = False
) -> None:
    """Write a family's features as space-delimited text with a header and one row per sample."""
    columns = ["sample_id", *summary.features]
    output_df = table.select(*columns).toDF(
        *get_output_feature_names(columns, legacy_headers)
    )
    write_csv(output_df, f"{output}/{layout.COHORT_SUMMARIES[summary.name]}", " ")


def split_summary_by_family(summary: DataFrame) -> dict[SummarySpec, DataFrame]:
    """Map each feature family to its `summarize_samples` rows. Insert sizes exclude samples with no fragments."""
    samples_with_fragments = summary.filter("n_fragments > 0")
    return dict.fromkeys(stage_files.SUMMARIES, summary) | {
        stage_files.INSERT_SUMMARY: samples_with_fragments
    }


def _build_summary_writers(
    table: DataFrame, summary: SummarySpec, output: str, legacy_headers: bool
) -> list[Callable]:
    """Return the cohort summary writer followed by the per-sample writer."""
    cohort_writer = partial(
        write_cohort_summary, table, summary, output, legacy_headers
    )
    return [
        cohort_writer,
        partial(stage_files.write_summary_lines, table, summary, output),
    ]


def _publish_summary(
    table: DataFrame,
    summary: SummarySpec,
    output: str,
    per_sample: bool = True,
    legacy_headers: bool = False,
) -> DataFrame:
    table = materialize(table)
    writers = _build_summary_writers(table, summary, output, legacy_headers)
    run_concurrently(table.sparkSession, *(writers if per_sample else writers[:1]))
    return table


def _get_distinct_samples(alignments: DataFrame) -> DataFrame:
    return alignments.select("sample_id").distinct()


def publish_insert_sizes(alignments: DataFrame, output: str) -> DataFrame:
    """Publish and return the fragment lengths for each sample."""
    stage_files.write_size_lists(
        insert_sizes.count_fragments_by_size(alignments), output
    )
    return insert_sizes.get_fragment_sizes(alignments)


def publish_insert_summary(
    alignments: DataFrame,
    output: str,
    per_sample: bool = True,
    legacy_headers: bool = False,
) -> DataFrame:
    """Publish and return the insert-size features, for the cohort and optionally per sample."""
    table = insert_sizes.summarize_sizes(
        insert_sizes.count_fragments_by_size(alignments)
    )
    return _publish_summary(
        table, stage_files.INSERT_SUMMARY, output, per_sample, legacy_headers
    )


def publish_methylation(alignments: DataFrame, output: str) -> DataFrame:
    """Publish and return the methylation features, per sample and for the cohort."""
    return _publish_summary(
        methylation.summarize_methylation(alignments),
        stage_files.METHYLATION_SUMMARY,
        output,
    )


def publish_position_summary(
    alignments: DataFrame, output: str, contig_length: int = CHR21_LENGTH
) -> DataFrame:
    """Publish and return the region counts, per sample and for the cohort."""
    table = positions.summarize_positions(alignments, contig_length)
    return _publish_summary(table, stage_files.POSITION_SUMMARY, output)


def publish_position_bins(alignments: DataFrame, output: str) -> DataFrame:
    """Publish each sample's position bin file and return the counts."""
    counts = materialize(positions.bin_counts(alignments))
    stage_files.write_bin_files(counts, _get_distinct_samples(alignments), output)
    return counts


def publish_end_motifs(
    alignments: DataFrame, output: str, motif_length: int = motifs.MOTIF_LENGTH
) -> DataFrame:
    """Publish each sample's motif count file and return the counts with each motif's rank in that file."""
    counts = materialize(
        motifs.with_motif_rank(motifs.motif_counts(alignments, motif_length))
    )
    stage_files.write_motif_files(counts, _get_distinct_samples(alignments), output)
    return counts


def _publish_all_families(
    alignments: DataFrame, output: str, settings: FeatureSettings, legacy_headers: bool
) -> None:
    """Publish the outputs of every feature family, plus the motif feature matrix, using shared scans."""
    summary, motif_counts = materialize_read_aggregates(alignments, settings)
    motif_path = f"{output}/{layout.MOTIF_FEATURES}"
    run_concurrently(
        alignments.sparkSession,
        lambda: write_feature_matrix(
            motifs.build_motif_matrix(motif_counts, summary, settings.motif_count),
            motif_path,
        ),
        lambda: stage_files.write_motif_files(
            motifs.with_motif_rank(motif_counts), summary, output
        ),
        lambda: stage_files.write_size_lists(
            insert_sizes.count_fragments_by_size(alignments), output
        ),
        lambda: stage_files.write_bin_files(
            positions.bin_counts(alignments), summary, output
        ),
        *(
            writer
            for family, table in split_summary_by_family(summary).items()
            for writer in _build_summary_writers(table, family, output, legacy_headers)
        ),
    )


@staging()
def extract_features(
    spark: SparkSession,
    alignments: str,
    output: str,
    family: Literal[
        "all", "insert-sizes", "end-motifs", "methylation", "positions"
    ] = "all",
    contig_length: int = CHR21_LENGTH,
    motif_length: int = motifs.MOTIF_LENGTH,
    motif_count: int = motifs.TOP_MOTIFS,
    legacy_headers: bool = False,
) -> None:
    """Publish per-sample stage files and cohort summaries from an alignment table, for one or all feature families."""
    settings = FeatureSettings(contig_length, motif_length, motif_count)
    publishers = {
        "all": [
            partial(
                _publish_all_families, settings=settings, legacy_headers=legacy_headers
            )
        ],
        "insert-sizes": [
            publish_insert_sizes,
            partial(publish_insert_summary, legacy_headers=legacy_headers),
        ],
        "end-motifs": [partial(publish_end_motifs, motif_length=motif_length)],
        "methylation": [publish_methylation],
        "positions": [
            publish_position_bins,
            partial(publish_position_summary, contig_length=contig_length),
        ],
    }
    records = read_alignments(spark, alignments)
    run_concurrently(
        spark,
        *(partial(publisher, records, output) for publisher in publishers[family]),
    )


def build_feature_matrix(
    spark: SparkSession,
    alignments: str,
    sheet: str,
    output: str,
    contig_length: int = CHR21_LENGTH,
    motif_length: int = motifs.MOTIF_LENGTH,
    motif_count: int = motifs.TOP_MOTIFS,
    legacy_headers: bool = False,
) -> FeatureMatrix:
    """Build and publish the labelled feature matrix directly from an alignment table, without stage files."""
    settings = FeatureSettings(contig_length, motif_length, motif_count)
    matrix = build_matrix_from_reads(
        read_alignments(spark, alignments), settings
    ).labelled(read_labels(spark, sheet))
    return write_feature_matrix(
        matrix, f"{output}/{layout.FEATURE_MATRIX}", legacy_headers
    )
