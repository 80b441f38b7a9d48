"""Quality checks for alignment records and downsampling of high-depth samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from fraglens.functions.reads import (
    DUPLICATE,
    QC_FAIL,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    has_flag,
    is_fragment,
    is_fragment_end,
    is_proper_pair,
)
from fraglens.operators.joins import join_dimension
from fraglens.operators.methylation import CALLS_TAG
from fraglens.operators.motifs import MOTIF_LENGTH
from fraglens.operators.order_statistics import with_cumulative_counts
from fraglens.workspace import materialize

# 2^15 registers give a relative standard error of about 0.6%.
HLL_PRECISION_BITS = 15
# Number of leading bits of the 64-bit sampling hash used to bucket a sample's read names.
TICKET_BAND_BITS = 14


def compute_filter_funnel(alignments: DataFrame) -> DataFrame:
    """Count, per sample, the records that each extraction filter keeps and the flagged records that still pass."""
    tlen = col("tlen")
    has_calls = coalesce(
        exists("tags", lambda tag: tag.startswith(CALLS_TAG)), lit(False)
    )
    conditions = {
        "n_unmapped": has_flag(UNMAPPED),
        "n_proper": is_proper_pair(),
        "n_fragments": is_fragment(),
        "n_right_mates": is_proper_pair() & (tlen < 0),
        "n_zero_length": is_proper_pair() & (tlen == 0),
        "n_short_seq": is_fragment_end() & (substring("seq", MOTIF_LENGTH, 1) == ""),
        "n_without_calls": is_proper_pair() & ~has_calls,
        "n_flagged_fragments": is_fragment()
        & has_flag(SECONDARY | QC_FAIL | DUPLICATE | SUPPLEMENTARY),
    }
    return (
        alignments.select(
            "sample_id",
            *(condition.alias(name) for name, condition in conditions.items())
        )
        .groupBy("sample_id")
        .agg(
            count("*").alias("n_records"),
            *(count_if(name).alias(name) for name in conditions)
        )
        .withColumn("proper_share", col("n_proper") / col("n_records"))
    )


def check_mates(alignments: DataFrame) -> DataFrame:
    """Count each sample's read names by pairing status. A paired name has exactly one left and one right mate."""
    n_rows = col("n_rows")
    tlen_sum = col("balance")
    conditions = {
        "n_paired": (n_rows == 2) & (tlen_sum == 0),
        "n_left_only": (n_rows == 1) & (tlen_sum > 0),
        "n_right_only": (n_rows == 1) & (tlen_sum < 0),
        "n_mismatched": (n_rows == 2) & (tlen_sum != 0),
        "n_surplus": n_rows > 2,
    }
    return (
        alignments.filter(is_fragment_end())
        .groupBy("sample_id", "qname")
        .agg(count("*").alias("n_rows"), F.sum("tlen").alias("balance"))
        .groupBy("sample_id")
        .agg(
            count("*").alias("n_names"),
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        )
        .withColumn("all_paired", col("n_paired") == col("n_names"))
    )


def estimate_distinct_fragments(alignments: DataFrame) -> DataFrame:
    """Estimate distinct molecules per sample with HyperLogLog, keyed by contig, position and length."""
    sketch = hll_sketch_agg(xxhash64("rname", "pos", "tlen"), HLL_PRECISION_BITS)
    return (
        alignments.filter(is_fragment())
        .groupBy("sample_id")
        .agg(
            count("*").alias("n_fragments"),
            least(hll_sketch_estimate(sketch), count("*")).alias("distinct_estimate"),
        )
        .withColumn(
            "duplicate_share", 1 - col("distinct_estimate") / col("n_fragments")
        )
    )


def downsample(
    alignments: DataFrame, target: int | None = None, seed: int = 42
) -> DataFrame:
    """Keep all records for exactly `target` random read names per sample, or for all names if there are fewer.

    The target defaults to the lower median of the sample depths. Each read name gets a seeded hash as its
    sampling key, and the lowest keys are kept. Cumulative counts per hash bucket locate the bucket in which a
    sample reaches the target, so only that bucket is sorted and the records are just filtered by the cutoff key.
    """
    sampling_key = struct(
        xxhash64(lit(seed), "sample_id", "qname").alias("draw"), "qname"
    )
    read_names = (
        alignments.select("sample_id", "qname")
        .distinct()
        .select("sample_id", sampling_key.alias("ticket"))
    )
    read_names = materialize(
        read_names.withColumn("band", shiftright("ticket.draw", 64 - TICKET_BAND_BITS))
    )
    buckets = materialize(
        with_cumulative_counts(
            read_names.groupBy("sample_id", "band").agg(count("*").alias("n")),
            ["sample_id"],
            "band",
        )
    )
    if target is None:
        # The exact percentile stores one count per distinct depth: under two million even for a trillion read names.
        median = expr("bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY total_n))")
        target = buckets.filter("cumulative_n = total_n").agg(median).first()[0] or 0
    elif target < 1:
        raise ValueError("The target depth must be at least 1")

    cutoff_buckets = (
        buckets.filter(col("total_n") > target)
        .withColumn("still_wanted", target - (col("cumulative_n") - col("n")))
        .filter(col("still_wanted").between(1, col("n")))
        .select("sample_id", "band", "still_wanted")
    )
    cutoff_keys = materialize(
        read_names.join(cutoff_buckets, ["sample_id", "band"])
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("sample_id", "band").orderBy("ticket")
            ),
        )
        .filter(col("place") == col("still_wanted"))
        .select("sample_id", col("ticket").alias("last_winner"))
    )
    is_selected = col("last_winner").isNull() | (sampling_key <= col("last_winner"))
    return (
        join_dimension(alignments, cutoff_keys, ["sample_id"], "left")
        .filter(is_selected)
        .select(*alignments.columns)
    )
