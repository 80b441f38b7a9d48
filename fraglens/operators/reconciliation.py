"""Consistency checks across the stage files of a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, greatest, least, when

from fraglens.features import REGION_COUNTS


def reconcile_totals(
    summary_values: DataFrame, motif_counts: DataFrame, bin_counts: DataFrame
) -> DataFrame:
    """Compute the seven fragment totals implied by each sample's files and the spread between them.

    Totals from one complete extraction match, allowing for two reads per fragment. A stale or truncated file
    produces a `spread` above 0, and a missing or unreadable file produces a null total.
    """
    feature, side = col("feature"), col("side")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    totals = {
        "n_fragments": sum_if("value", feature == "n_fragments"),
        "n_reads": sum_if("value", feature == "n_reads"),
        "total_fragments": sum_if("value", feature == "total_fragments"),
        "region_sum": sum_if("value", feature.isin(*REGION_COUNTS)),
        "start_sum": sum_if("n", side == "start"),
        "end_sum": sum_if("n", side == "end"),
        "bin_sum": sum_if("n", col("bin_no").isNotNull()),
    }
    fragment_counts = [
        col(name) / 2 if name == "n_reads" else col(name) for name in totals
    ]
    return (
        summary_values.unionByName(motif_counts, allowMissingColumns=True)
        .unionByName(bin_counts, allowMissingColumns=True)
        .groupBy("sample_id")
        .agg(*(value.alias(name) for name, value in totals.items()))
        .withColumn("spread", greatest(*fragment_counts) - least(*fragment_counts))
        .withColumn(
            "complete", forall(array(*fragment_counts), lambda value: value.isNotNull())
        )
        .withColumn("consistent", col("spread") == 0)
    )
