"""Fragment coverage of single bases, genes and transcription factor binding sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    when,
)

from fraglens.functions.reads import position_bin, fragment_midpoint, is_fragment
from fraglens.operators.intervals import join_positions, join_overlapping_intervals
from fraglens.operators.joins import join_dimension
from fraglens.operators.running import RunningAggregate, with_running_aggregates

PER_MILLION = 1e6


def _count_fragments_per_sample(alignments: DataFrame) -> DataFrame:
    return (
        alignments.filter(is_fragment())
        .groupBy("sample_id")
        .agg(count("*").alias("n_fragments"))
    )


def compute_coverage_runs(alignments: DataFrame) -> DataFrame:
    """Compute each sample's coverage as maximal half-open intervals of constant, positive depth.

    Each fragment emits +1 at its start and -1 at its end, so the cost is independent of fragment length.
    These deltas are summed per position and then accumulated along the contig, one megabase per task.
    """
    keys = ["sample_id", "rname"]
    deltas = (
        alignments.filter(is_fragment())
        .selectExpr(*keys, "stack(2, pos, 1, pos + tlen, -1) AS (end_pos, change)")
        .groupBy(*keys, "end_pos")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    previous_pos = RunningAggregate(F.max, col("end_pos"))
    depth = RunningAggregate(F.sum, col("change"))
    runs = with_running_aggregates(
        deltas,
        keys,
        ["end_pos"],
        position_bin("end_pos"),
        start_pos=previous_pos,
        depth=depth,
    )
    return runs.filter(col("depth") > 0).select(*keys, "start_pos", "end_pos", "depth")


def count_fragments_per_gene(alignments: DataFrame, regions: DataFrame) -> DataFrame:
    """Count the fragments that overlap each gene and those that start within it, per sample."""
    start = col("pos")
    fragments = alignments.filter(is_fragment()).select(
        "sample_id", "rname", "pos", "tlen"
    )
    return (
        join_overlapping_intervals(
            fragments, start, start + col("tlen"), regions.filter(col("kind") == "gene")
        )
        .groupBy("sample_id", "region_id", "region_name")
        .agg(
            count("*").alias("n_overlapping"),
            count_if(start >= col("start_pos")).alias("n_starts"),
        )
        .join(_count_fragments_per_sample(alignments), "sample_id")
        .withColumn(
            "starts_per_million", PER_MILLION * col("n_starts") / col("n_fragments")
        )
        .drop("n_fragments")
    )


def compute_binding_site_profile(
    alignments: DataFrame,
    regions: DataFrame,
    classes: DataFrame,
    flank: int = 1000,
    step: int = 10,
) -> DataFrame:
    """Count fragment midpoints by factor, class and strand-aware offset from the binding site centre.

    Offsets range from -`flank` to `flank` - 1, in bins of `step` bases.
    """
    centre = col("centre")
    site_windows = (
        regions.filter((col("kind") == "binding_site") & col("region_name").isNotNull())
        .select(
            "contig",
            col("region_name").alias("factor"),
            shiftright(col("start_pos") + col("end_pos"), 1).alias("centre"),
            when(col("strand") == "-", -1).otherwise(1).alias("direction"),
        )
        .withColumns({"start_pos": centre - flank, "end_pos": centre + flank + 1})
    )
    midpoints = alignments.filter(is_fragment()).select(
        "sample_id", "rname", fragment_midpoint().alias("midpoint")
    )
    offset = (col("midpoint") - centre) * col("direction")
    binned_offsets = (
        join_positions(midpoints, col("midpoint"), site_windows)
        .filter(offset < flank)
        .select(
            "sample_id",
            "factor",
            (offset - pmod(offset, lit(step))).cast("int").alias("offset_start"),
        )
    )
    # Safe to broadcast: one row per class.
    class_totals = (
        _count_fragments_per_sample(alignments)
        .join(classes, "sample_id")
        .groupBy("class_name")
        .agg(F.sum("n_fragments").alias("n_fragments"))
    )
    return (
        join_dimension(binned_offsets, classes, ["sample_id"])
        .groupBy("factor", "class_name", "offset_start")
        .agg(count("*").alias("n"))
        .join(broadcast(class_totals), "class_name")
        .withColumn("per_million", PER_MILLION * col("n") / col("n_fragments"))
        .select("factor", "class_name", "offset_start", "n", "per_million")
    )
