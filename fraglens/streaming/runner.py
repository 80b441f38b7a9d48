"""Helpers for writing streams to tables, with checkpoints stored in the same output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraglens.sources.versioned import UpsertTable, SnapshotTable
from fraglens.workspace import (
    SHUFFLE_PARTITIONS_SETTING,
    create_isolated_session,
    get_shuffle_partitions,
    staging,
)

CHECKPOINT_FOLDER = "_checkpoints"
STATE_PARTITIONS_SETTING = "spark.fraglens.statePartitions"


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session for stateful streaming aggregations.

    A query's shuffle partition count is fixed at its first run, and it writes a state file per partition and batch.
    State holds only counts, so `spark.fraglens.statePartitions` can be set below the session's partition count.
    """
    return create_isolated_session(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: spark.conf.get(
                STATE_PARTITIONS_SETTING, str(get_shuffle_partitions(spark))
            )
        },
    )


def run_stream(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    follow: bool,
) -> None:
    """Call `write_batch` on each micro-batch until the input is exhausted or, with `follow`, the query is stopped.

    After a crash the last batch is replayed with the same batch ID, so `write_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        staging()(write_batch)
    )
    writer = writer.option("checkpointLocation", f"{output}/{CHECKPOINT_FOLDER}/{name}")
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate_stream(
    agg_df: DataFrame, keys: tuple[str, ...], output: str, name: str, follow: bool
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into the table `<output>/<name>`, and return that table."""
    table = UpsertTable(agg_df.sparkSession, f"{output}/{name}", agg_df.schema, keys)
    run_stream(agg_df, "update", table.write, output, name, follow)
    return table.read()


def write_report_stream(
    agg_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
    follow: bool,
) -> DataFrame:
    """Write a report on the full aggregate to `<output>/<name>` after each micro-batch. Return the latest snapshot."""
    table = SnapshotTable(
        agg_df.sparkSession, f"{output}/{name}", build_report(agg_df).schema
    )

    def write_snapshot(totals: DataFrame, batch_id: int) -> None:
        table.write(build_report(totals), batch_id)

    run_stream(agg_df, "complete", write_snapshot, output, name, follow)
    return table.read()
