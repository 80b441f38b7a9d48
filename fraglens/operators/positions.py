"""Fragment start counts per fixed-width bin and per third of a contig."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fraglens.features import REGION_COUNTS, FeatureMatrix
from fraglens.functions.labels import CLASSES
from fraglens.functions.reads import (
    BIN_WIDTH,
    CHR21_LENGTH,
    position_bin,
    is_fragment,
    is_from_forward_strand,
    contig_third,
)
from fraglens.functions.scalars import array_literal, is_finite
from fraglens.operators.joins import build_dense_grid, join_dimension
from fraglens.workspace import materialize

RESIDUAL_DECIMALS = 6


def fragment_intervals(alignments: DataFrame) -> DataFrame:
    """Return each fragment as a half-open interval, with its start and end bins and the contig third it starts in."""
    start = col("pos")
    end = col("pos") + col("tlen")
    return alignments.filter(is_fragment()).select(
        "sample_id",
        "qname",
        "rname",
        start.alias("start_pos"),
        end.alias("end_pos"),
        position_bin(start).alias("start_bin"),
        position_bin(end).alias("end_bin"),
        contig_third(start).alias("region_no"),
    )


def bin_counts(
    alignments: DataFrame, width: int = BIN_WIDTH, by_contig: bool = False
) -> DataFrame:
    """Count fragment starts per sample and bin as `n`. Supports streaming DataFrames.

    By default, bins are pooled across contigs, which suits single-chromosome studies. Set `by_contig` to split them.
    """
    keys = ["sample_id", "rname"] if by_contig else ["sample_id"]
    fragments = alignments.filter(is_fragment())
    return fragments.groupBy(*keys, position_bin("pos", width).alias("bin_no")).agg(
        count("*").alias("n")
    )


def count_fragments_by_strand_and_bin(
    alignments: DataFrame, width: int = BIN_WIDTH
) -> DataFrame:
    """Count fragment starts per sample, contig and bin, split by strand of origin."""
    is_forward = is_from_forward_strand()
    n_forward = col("n_forward")
    return (
        alignments.filter(is_fragment())
        .groupBy("sample_id", "rname", position_bin("pos", width).alias("bin_no"))
        .agg(
            count_if(is_forward).alias("n_forward"),
            count_if(~is_forward).alias("n_reverse"),
            count_if(is_forward.isNull()).alias("n_unknown"),
        )
        .withColumn(
            "forward_share", try_divide(n_forward, n_forward + col("n_reverse"))
        )
    )


def region_count_aggs(region: Column) -> list[Column]:
    """Build aggregate expressions that count the rows in each contig third, ignoring rows with a null `region`."""
    return [
        count_if(region == region_no).alias(name)
        for region_no, name in enumerate(REGION_COUNTS, start=1)
    ]


def summarize_positions(
    alignments: DataFrame, contig_length: int = CHR21_LENGTH
) -> DataFrame:
    """Count fragment starts per sample and chromosome third. Samples without fragments get zero counts."""
    region = when(is_fragment(), contig_third(col("pos"), contig_length))
    return alignments.groupBy("sample_id").agg(
        *region_count_aggs(region), count(region).alias("total_fragments")
    )


def contig_region_counts(records: DataFrame, contig_lengths: DataFrame) -> DataFrame:
    """Count fragment starts per sample and contig third, using the contig length declared in each record's file.

    Redelivered lines count once. Deduplication runs after the sequences have been dropped.
    """
    length = col("contig_length")
    fragments = (
        records.filter(is_fragment())
        .select("file_name", "line_no", "sample_id", "rname", "pos")
        .distinct()
    )
    return (
        join_dimension(fragments, contig_lengths, ["file_name", "rname"], "left")
        .groupBy("sample_id", "rname")
        .agg(
            *region_count_aggs(
                when(length.isNotNull(), contig_third(col("pos"), length))
            ),
            count_if(length.isNull()).alias("n_no_length"),
            count("*").alias("total_fragments"),
        )
    )


def compute_region_proportions(summary: DataFrame) -> FeatureMatrix:
    """Convert the three region counts of a position summary to proportions, skipping samples without fragments."""
    total = col("total_fragments")
    proportions = [(col(name) / total).alias(name) for name in REGION_COUNTS]
    return FeatureMatrix.from_columns(
        summary.filter(total > 0).select("sample_id", *proportions)
    )


def count_fragments_by_class_and_bin(
    alignments: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count fragment starts per class and bin as `n`, pooled across contigs. Supports streaming DataFrames."""
    fragments = alignments.filter(is_fragment()).select(
        "sample_id", position_bin("pos").alias("bin_no")
    )
    labelled = join_dimension(fragments, classes, ["sample_id"])
    return labelled.groupBy("class_name", "bin_no").agg(count("*").alias("n"))


def sum_counts_by_class(counts: DataFrame, classes: DataFrame) -> DataFrame:
    """Sum per-sample bin counts by class, zero-filling both classes from bin 0 to the last bin seen in either."""
    keys = ["class_name", "bin_no"]
    pooled = materialize(
        counts.join(classes, "sample_id").groupBy(*keys).agg(F.sum("n").alias("n"))
    )
    return (
        pooled.agg(F.max("bin_no").alias("last_bin"))
        .select(explode(sequence(lit(0), "last_bin")).alias("bin_no"))
        .withColumn("class_name", explode(array_literal(CLASSES)))
        .join(pooled, keys, "left")
        .fillna(0, "n")
    )


def class_track(class_counts: DataFrame) -> DataFrame:
    """Add a `percent` column with each bin's count as a percentage of its class total."""
    class_total = F.sum("n").over(Window.partitionBy("class_name"))
    return class_counts.withColumn("percent", try_divide(100.0 * col("n"), class_total))


def normalize_by_mappability(
    contig_counts: DataFrame, genome_bins: DataFrame
) -> DataFrame:
    """Compare each sample's count in every genome bin with the count expected from depth and mappable length.

    `contig_counts` comes from `bin_counts(by_contig=True)`. Bins without mappable bases have a null expected count.
    """
    keys = ["contig", "bin_no"]
    mappable = col("bin_length") * col("mappability")
    weights = genome_bins.select(
        *keys, when(is_finite(mappable) & (mappable > 0), mappable).alias("weight")
    )
    counts = contig_counts.withColumnRenamed("rname", "contig")
    depths = (
        counts.join(weights, keys, "left")
        .groupBy("sample_id")
        .agg(
            F.sum(when(col("weight").isNotNull(), col("n")).otherwise(0)).alias(
                "usable_n"
            )
        )
    )
    expected = col("usable_n") * (col("weight") / weights.agg(F.sum("weight")).scalar())
    return (
        build_dense_grid(depths, weights, keys)
        .join(counts, ["sample_id", *keys], "left")
        .select(
            "sample_id", *keys, zeroifnull("n").alias("n"), expected.alias("expected_n")
        )
        .withColumn("coverage_ratio", try_divide("n", "expected_n"))
    )


def detect_coverage_artifacts(counts: DataFrame) -> DataFrame:
    """Measure each sample's deviation from the cohort coverage profile and report the bin that deviates most.

    Pearson residuals, (count - expected) / sqrt(expected), are computed for all bins covered by any sample.
    `dispersion` is their mean square, which is close to 1 when counting noise is the only source of variation.
    """
    counts = materialize(
        counts.groupBy("sample_id", "bin_no")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 0)
    )
    totals = counts.groupBy("sample_id").agg(F.sum("n").alias("total_fragments"))
    pooled = counts.groupBy("bin_no").agg(
        F.sum(col("n").cast("double")).alias("pooled_n")
    )
    proportion = col("pooled_n") / pooled.agg(F.sum("pooled_n")).scalar()
    profile = materialize(pooled.select("bin_no", proportion.alias("share")))

    expected = col("share") * col("total_fragments")
    residual = col("residual")
    raw_residual = (col("n") - expected) / sqrt(expected)
    bin_stats = struct(
        -F.round(F.abs(residual), RESIDUAL_DECIMALS),
        "bin_no",
        "n",
        expected.alias("expected"),
        residual,
    )
    return (
        build_dense_grid(totals, profile, ["bin_no"])
        .join(counts, ["sample_id", "bin_no"], "left")
        .fillna(0, "n")
        .withColumn(
            "residual",
            when(F.abs(raw_residual) < 10.0**-RESIDUAL_DECIMALS, 0.0).otherwise(
                raw_residual
            ),
        )
        .groupBy("sample_id", "total_fragments")
        .agg(
            avg(residual * residual).alias("dispersion"),
            F.min(bin_stats).alias("worst"),
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.bin_no AS worst_bin",
            *(
                f"worst.{name} AS worst_{name}"
                for name in ("n", "expected", "residual")
            ),
        )
    )
