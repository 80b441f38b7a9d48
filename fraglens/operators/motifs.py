"""End motifs: the first bases of the two reads of a fragment.

Motifs are used as stored: case and N bases are preserved, and nothing is reverse-complemented. Records are
pre-aggregated before any shuffle, so window functions run over a vocabulary whose size depends on motif length
rather than sequencing depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    least,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from fraglens.features import FeatureMatrix
from fraglens.functions.reads import (
    SECONDARY,
    SUPPLEMENTARY,
    high_quality_prefix_length,
    has_flag,
    is_fragment_end,
    mate_side,
)
from fraglens.functions.scalars import array_literal, double_array
from fraglens.workspace import materialize, get_shuffle_partitions

MOTIF_LENGTH = 4
TOP_MOTIFS = 20
SIDES = ("start", "end")


def extract_fragment_ends(alignments: DataFrame, k: int = MOTIF_LENGTH) -> DataFrame:
    """Return fragment-end records with at least `k` bases, adding `side` and `motif` columns."""
    return (
        alignments.filter(is_fragment_end())
        .withColumns({"side": mate_side(), "motif": substring("seq", 1, k)})
        .filter(length("motif") == k)
    )


def motif_counts(
    alignments: DataFrame, k: int = MOTIF_LENGTH, keys: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Return the record count `n` per sample (or other `keys`), side and motif."""
    return (
        extract_fragment_ends(alignments, k)
        .groupBy(*keys, "side", "motif")
        .agg(count("*").alias("n"))
    )


def count_cohort_motifs(alignments: DataFrame, k: int = MOTIF_LENGTH) -> DataFrame:
    """Return the cohort-wide record count `n` per side and motif. Supports streaming input."""
    return (
        extract_fragment_ends(alignments, k)
        .groupBy("side", "motif")
        .agg(count("*").alias("n"))
    )


def with_motif_rank(counts: DataFrame) -> DataFrame:
    """Add `motif_rank` per sample and side, matching the count file order: by count, then motif, both descending."""
    rank_window = Window.partitionBy("sample_id", "side").orderBy(
        desc("n"), desc("motif")
    )
    return counts.withColumn("motif_rank", row_number().over(rank_window))


def _cohort_rank() -> Column:
    return row_number().over(Window.partitionBy("side").orderBy(desc("n"), "motif"))


def _side_frequency() -> Column:
    return col("n") / F.sum("n").over(Window.partitionBy("side"))


def build_motif_vocabulary(counts: DataFrame) -> DataFrame:
    """Return every motif in the cohort with its total count, sample count, frequency and rank per side."""
    return (
        counts.groupBy("side", "motif")
        .agg(F.sum("n").alias("n"), count("*").alias("n_samples"))
        .withColumns({"share": _side_frequency(), "motif_rank": _cohort_rank()})
        .withColumn("in_top20", col("motif_rank") <= TOP_MOTIFS)
        .withColumn("vocabulary_size", count("*").over(Window.partitionBy("side")))
    )


def top_motifs(cohort_counts: DataFrame, top_n: int = TOP_MOTIFS) -> DataFrame:
    """Return the `top_n` most frequent motifs per side with their frequencies. Ties are broken by ascending motif."""
    rank = _cohort_rank().alias("motif_rank")
    frequency = _side_frequency().alias("share")
    ranked = cohort_counts.select("side", "motif", rank, "n", frequency)
    return ranked.filter(col("motif_rank") <= top_n)


def build_motif_matrix(
    counts: DataFrame, samples: DataFrame, top_n: int = TOP_MOTIFS
) -> FeatureMatrix:
    """Build the frequency matrix of the cohort's top start and end motifs (see `build_frequency_matrix`).

    `counts` is read twice. Only the 2 * `top_n` selected motifs are collected to the driver.
    """
    cohort_counts = counts.groupBy("side", "motif").agg(F.sum("n").alias("n"))
    top_rows = (
        top_motifs(cohort_counts, top_n).select("side", "motif", "motif_rank").collect()
    )
    top_rows.sort(key=lambda row: (SIDES.index(row.side), row.motif_rank))
    return build_frequency_matrix(
        counts, samples, tuple(f"{row.side}_{row.motif}" for row in top_rows)
    )


def build_frequency_matrix(
    counts: DataFrame, samples: DataFrame, features: tuple[str, ...]
) -> FeatureMatrix:
    """Build a frequency matrix for motif features such as 'start_ACGT', with a row for each sample in `samples`.

    Frequencies are relative to the sample's total motif count on that side, including motifs not in `features`,
    and are 0 if that total is 0.
    """
    # Each selected motif gets its own pivot column; the remaining motifs share one column per side.
    columns = [*features, *SIDES]
    feature = concat_ws("_", "side", "motif")
    column_index = coalesce(
        when(
            feature.isin(list(features)),
            array_position(array_literal(features), feature) - 1,
        ),
        *(when(col("side") == side, columns.index(side)) for side in SIDES),
    )
    pivoted = (
        counts.select("sample_id", "n", column_index.alias("column_no"))
        .unionByName(samples.select("sample_id"), allowMissingColumns=True)
        .groupBy("sample_id")
        .pivot("column_no", list(range(len(columns))))
        .sum("n")
        .fillna(0)
    )
    side_totals = [
        " + ".join(f"`{i}`" for i, name in enumerate(columns) if name.startswith(side))
        + f" AS {side}_total"
        for side in SIDES
    ]
    sides = (name.partition("_")[0] for name in features)
    frequencies = double_array(
        f"zeroifnull(try_divide(`{i}`, {side}_total))" for i, side in enumerate(sides)
    )
    return FeatureMatrix(
        features,
        pivoted.selectExpr("*", *side_totals).select(
            "sample_id", frequencies.alias("values")
        ),
    )


def unpivot_motif_matrix(matrix: FeatureMatrix) -> DataFrame:
    """Unpivot the output of `build_motif_matrix` to long format, adding each motif's rank within its side."""
    n_start_motifs = sum(feature.startswith("start_") for feature in matrix.features)
    feature_no = col("feature_no")
    rank = when(feature_no > n_start_motifs, feature_no - n_start_motifs).otherwise(
        feature_no
    )
    return matrix.to_cells().select(
        "sample_id",
        "feature",
        rank.alias("motif_rank"),
        col("value").alias("frequency"),
    )


def count_motifs_by_length(
    alignments: DataFrame, shortest: int = 2, longest: int = 6, min_quality: int = 20
) -> DataFrame:
    """Compute motif counts and frequencies for each length from `shortest` to `longest`.

    `n_high_quality` counts only the occurrences in which every base has a quality of at least `min_quality`.

    Records are counted once by their longest motif, and shorter motifs are rolled up from those counts. The counts
    are first repartitioned by sample and side, so the per-length sums and frequencies need no further shuffle.
    Regardless of sequencing depth, each sample and side has at most `longest` + 1 count rows per distinct motif.
    """
    prefix_counts = (
        extract_fragment_ends(alignments, shortest)
        .groupBy(
            "sample_id",
            "side",
            substring("seq", 1, longest).alias("bases"),
            least(high_quality_prefix_length(min_quality), lit(longest)).alias(
                "n_good_bases"
            ),
        )
        .agg(count("*").alias("n"))
    )
    # Partial aggregation, final aggregation and the window sort share one stage, so double the partition count.
    # Without an explicit count, AQE would coalesce partitions based on their size before the explode.
    n_partitions = 2 * get_shuffle_partitions(alignments.sparkSession)
    return (
        prefix_counts.repartition(n_partitions, "sample_id", "side")
        .withColumn("k", explode(sequence(lit(shortest), length("bases"))))
        .groupBy("sample_id", "k", "side", F.left("bases", "k").alias("motif"))
        .agg(
            F.sum("n").alias("n"),
            F.sum(when(col("n_good_bases") >= col("k"), col("n")).otherwise(0)).alias(
                "n_high_quality"
            ),
        )
        .withColumn(
            "frequency",
            col("n") / F.sum("n").over(Window.partitionBy("sample_id", "k", "side")),
        )
    )


def find_frequent_motifs(
    alignments: DataFrame, k: int = 8, min_frequency: float = 0.0005
) -> DataFrame:
    """Return motifs of length `k` whose frequency within their side is at least `min_frequency`.

    Partial counts over 4^k motifs are no larger than a sufficiently accurate sketch, so `n_estimate` is exact.
    """
    counts = count_cohort_motifs(alignments, k)
    # Small enough to broadcast: one row per side.
    side_totals = counts.groupBy("side").agg(F.sum("n").alias("side_total"))
    return (
        counts.join(broadcast(side_totals), "side")
        .filter(col("n") / col("side_total") >= min_frequency)
        .select("side", "motif", col("n").alias("n_estimate"), "side_total")
    )


def count_motif_pairs(alignments: DataFrame, k: int = MOTIF_LENGTH) -> DataFrame:
    """Compute the fragment count and mean insert size for each (start motif, end motif) pair.

    A read name is included if its deduplicated primary records are exactly one left and one right mate with the
    same absolute template length. A side has one distinct record if and only if its min and max are equal, so
    mates are paired in a single aggregation with constant-size state, regardless of the records per read name.
    """
    tlen = col("tlen")
    # Compare sequences by hash to avoid shuffling them in full.
    read = struct(
        tlen, substring("seq", 1, k).alias("motif"), xxhash64("seq").alias("digest")
    )
    left = when(tlen > 0, read)
    right = when(tlen < 0, read)
    pairs = (
        alignments.filter(is_fragment_end() & ~has_flag(SECONDARY | SUPPLEMENTARY))
        .groupBy("sample_id", "qname")
        .agg(
            F.min(left).alias("left"),
            F.min(right).alias("right"),
            ((F.min(left) == F.max(left)) & (F.min(right) == F.max(right))).alias(
                "unambiguous"
            ),
        )
        .filter(col("unambiguous") & (col("left.tlen") + col("right.tlen") == 0))
        .selectExpr(
            "sample_id",
            "left.motif AS start_motif",
            "right.motif AS end_motif",
            "left.tlen",
        )
        .filter((length("start_motif") == k) & (length("end_motif") == k))
    )
    counts = materialize(
        pairs.groupBy("start_motif", "end_motif").agg(
            count("*").alias("n"),
            count_distinct("sample_id").alias("n_samples"),
            avg("tlen").alias("insert_mean"),
        )
    )
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())
