"""Per-contig feature extraction for studies that span multiple chromosomes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fraglens.features import LONG_FORMAT_COLUMNS
from fraglens.operators import motifs
from fraglens.operators.joins import join_dimension
from fraglens.operators.matrix import merge_feature_families, summarize_samples
from fraglens.plans import layout
from fraglens.plans.extraction import split_summary_by_family, write_cohort_summary
from fraglens.plans.ingest import read_labels
from fraglens.sources.alignments import read_alignments
from fraglens.sources.matrix import write_feature_matrix
from fraglens.sources.storage import format_partition_name
from fraglens.sources.tables import read_with_schema
from fraglens.workspace import (
    materialize,
    run_concurrently,
    stage_table,
    staging,
    create_staging_folder,
)

_CELL_SCHEMA = "contig string, sample_id string, feature string, feature_no int, value double, disease_status string"


def extract_by_contig(
    spark: SparkSession,
    alignments: str,
    genome_bins: str,
    sheet: str,
    output: str,
    motif_length: int = motifs.MOTIF_LENGTH,
    motif_count: int = motifs.TOP_MOTIFS,
) -> DataFrame:
    """Publish cohort summaries, motif features and a labelled matrix per contig. Returns the matrices in long format.

    Region boundaries (thirds of the contig length) and top motifs are computed separately for each contig in
    `genome_bins`. Reads on other contigs are dropped. All contigs are aggregated together, then published separately.
    """
    cells_path = create_staging_folder(spark)
    group_keys = ["rname", "sample_id"]
    with staging():
        bins = read_with_schema(spark, genome_bins, "genome_bins").withColumnRenamed(
            "contig", "rname"
        )
        contigs = materialize(
            bins.groupBy("rname").agg(F.sum("bin_length").alias("contig_length"))
        )
        records = join_dimension(read_alignments(spark, alignments), contigs, ["rname"])
        aggregates = [
            summarize_samples(records, col("contig_length"), group_keys),
            motifs.motif_counts(records, motif_length, group_keys),
        ]
        # Sort before staging so that scans filtered to one contig can skip the other contigs' data.
        summary, counts = run_concurrently(
            spark, *(partial(stage_table, df.orderBy(*group_keys)) for df in aggregates)
        )
        labels = materialize(
            read_labels(spark, sheet).select("sample_id", "disease_status")
        )

        def publish_contig(contig_index: int, contig: str) -> None:
            contig_summary, contig_counts = (
                df.filter(col("rname") == contig).drop("rname")
                for df in (summary, counts)
            )
            folder = f"{output}/{layout.CONTIGS}/{format_partition_name(spark, 'contig', contig)}"
            for family, table in split_summary_by_family(contig_summary).items():
                write_cohort_summary(table, family, folder)
            frequencies = motifs.build_motif_matrix(
                contig_counts, contig_summary, motif_count
            )
            matrix = merge_feature_families(
                contig_summary,
                write_feature_matrix(frequencies, f"{folder}/{layout.MOTIF_FEATURES}"),
            )
            matrix = write_feature_matrix(
                matrix.labelled(labels), f"{folder}/{layout.FEATURE_MATRIX}"
            )
            matrix.to_cells().select(
                lit(contig).alias("contig"), *LONG_FORMAT_COLUMNS
            ).write.parquet(f"{cells_path}/{contig_index}")

        run_concurrently(
            spark,
            *(
                partial(publish_contig, i, row.rname)
                for i, row in enumerate(contigs.collect())
            ),
        )
    return spark.read.schema(_CELL_SCHEMA).parquet(cells_path, recursiveFileLookup=True)
