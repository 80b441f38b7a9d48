"""Nucleosome position calling from the midpoints of nucleosome-protected fragments.

A mononucleosome-sized fragment is centred near the nucleosome's dyad. Midpoints are pooled by class and
smoothed, and peaks in the resulting density are called such that no two cores overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from fraglens.functions.reads import position_bin, fragment_midpoint, is_fragment
from fraglens.operators.joins import join_dimension
from fraglens.operators.running import RunningAggregate, with_running_aggregates
from fraglens.workspace import materialize

# Nucleosome core length and mononucleosome fragment size range, in bases.
CORE_LENGTH = 147
MONONUCLEOSOME_SIZES = (120, 200)

BACKGROUND_FLANK = 500
# Calls further apart than this have room for an uncalled nucleosome between them.
MAX_NEIGHBOUR_SPACING = 2 * CORE_LENGTH


def call_nucleosomes(
    alignments: DataFrame,
    classes: DataFrame,
    bandwidth: int = 50,
    min_fragments: int = 3,
    tile_width: int = 250_000,
) -> DataFrame:
    """Call nucleosome positions, returning one row per class and nucleosome.

    `dyad_pos` is the centre and [`start_pos`, `end_pos`) is the core. `n_fragments` counts the midpoints within
    `bandwidth` bases, and `score` weights them by proximity. `enrichment` is the ratio of their density to that of
    the surrounding kilobase, and is always above 1. `spacing` is the distance from the previous call on the contig,
    and `has_neighbour` indicates whether that call is the adjacent nucleosome.

    Contigs are partitioned into tiles, padded with a margin that covers every position a call depends on. The
    result is therefore independent of `tile_width`, and a task sorts at most one row per base of its tile.
    """
    keys = ["class_name", "rname"]
    margin = max(2 * bandwidth, BACKGROUND_FLANK) + CORE_LENGTH
    dyad = col("dyad_pos")
    midpoints = alignments.filter(
        is_fragment() & col("tlen").between(*MONONUCLEOSOME_SIZES)
    ).select("sample_id", "rname", fragment_midpoint().alias("dyad_pos"))
    tiled_counts = (
        join_dimension(midpoints, classes, ["sample_id"])
        .withColumn(
            "tile",
            explode(
                sequence(
                    position_bin(dyad - margin, tile_width),
                    position_bin(dyad + margin, tile_width),
                )
            ),
        )
        .groupBy(*keys, "tile", "dyad_pos")
        .agg(count("*").alias("n"))
        .withColumn("offset", dyad - col("tile") * tile_width)
    )
    calls = materialize(
        _find_peaks(tiled_counts, [*keys, "tile"], bandwidth, min_fragments)
        .filter(col("tile") == position_bin(dyad, tile_width))
        .select(*keys, "dyad_pos", "n_fragments", "score", "enrichment")
    )
    spacing = dyad - col("previous")
    return with_running_aggregates(
        calls, keys, [dyad], position_bin(dyad), previous=RunningAggregate(F.max, dyad)
    ).select(
        *keys,
        "dyad_pos",
        greatest(dyad - CORE_LENGTH // 2, lit(1)).alias("start_pos"),
        (dyad + CORE_LENGTH // 2 + 1).alias("end_pos"),
        "n_fragments",
        "score",
        "enrichment",
        spacing.alias("spacing"),
        coalesce(spacing <= MAX_NEIGHBOUR_SPACING, lit(False)).alias("has_neighbour"),
    )


def _find_peaks(
    counts: DataFrame, keys: list[str], bandwidth: int, min_fragments: int
) -> DataFrame:
    """Find midpoint density peaks with enough support and enrichment, keeping the top score within a core length."""
    window = Window.partitionBy(*keys).orderBy("offset")
    offset, n = col("offset"), col("n")

    def prefix_sum(frame_end: int, value: Column) -> Column:
        return coalesce(
            F.sum(value).over(
                window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            lit(0),
        )

    def count_within(radius: int) -> Column:
        return prefix_sum(radius, n) - prefix_sum(-radius - 1, n)

    def ramp_sum(shift: int) -> Column:
        return (offset + shift) * prefix_sum(shift, n) - prefix_sum(shift, n * offset)

    def suppress_non_maxima(df: DataFrame, radius: int) -> DataFrame:
        sort_key = struct("score", (-offset).alias("leftness"))
        max_key = F.max(sort_key).over(window.rangeBetween(-radius, radius))
        return df.withColumn("is_strongest", sort_key == max_key).filter("is_strongest")

    # A triangular kernel is the second difference of a ramp, so prefix sums compute it in constant time per row.
    scored = counts.withColumns(
        {
            "score": (ramp_sum(bandwidth) - 2 * ramp_sum(0) + ramp_sum(-bandwidth))
            / bandwidth,
            "n_fragments": count_within(bandwidth),
            "background": count_within(BACKGROUND_FLANK) / (2 * BACKGROUND_FLANK + 1),
        }
    ).withColumn(
        "enrichment", col("n_fragments") / (2 * bandwidth + 1) / col("background")
    )
    local_maxima = suppress_non_maxima(scored, bandwidth)
    candidate_peaks = local_maxima.filter(
        (col("n_fragments") >= min_fragments) & (col("enrichment") > 1)
    )
    return suppress_non_maxima(candidate_peaks, CORE_LENGTH - 1)
