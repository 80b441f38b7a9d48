"""Incremental feature extraction that updates per-sample results without reprocessing unchanged samples."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from fraglens.operators import motifs, positions
from fraglens.operators.joins import filter_by_samples
from fraglens.operators.matrix import summarize_samples
from fraglens.plans import layout
from fraglens.sources.alignments import read_alignments, replace_samples
from fraglens.sources.sam import read_sam
from fraglens.sources.tables import RECORD_FIELDS
from fraglens.sources.versioned import UpsertTable
from fraglens.workspace import (
    materialize,
    run_concurrently,
    stage_table,
    staging,
    create_staging_folder,
)

RESULT_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": summarize_samples,
    "motif_counts": motifs.motif_counts,
    "position_bins": positions.bin_counts,
}

_LEDGER_SCHEMA = (
    "sample_id string, n_records bigint, fingerprint decimal(38, 0), run_id string"
)
_RESULT_KEYS = ["sample_id", "run_id"]


@dataclass(frozen=True)
class ResultStore:
    """Store for per-sample results, with a ledger that tracks each sample's current run ID and input fingerprint.

    Each run writes under a new run ID and commits to the ledger last. Reads are filtered by the ledger, so partial
    writes are never visible, reprocessed samples are replaced atomically, and other samples are unaffected.
    """

    spark: SparkSession
    output: str

    @property
    def ledger(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self._folder("ledger"),
            StructType.fromDDL(_LEDGER_SCHEMA),
            ("sample_id",),
        )

    def update(
        self, records: DataFrame, *extra_writers: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Extract results for samples that are new or whose records no longer match the ledger.

        `extra_writers` receive those samples' records before the ledger commit. Returns one row per sample in
        `records` or the ledger, with `n_records` and `n_records_before` (null if absent) and a `was_stale` flag.
        """
        ledger = self.ledger
        comparison = self._compare(records)
        latest_version = ledger.latest_version()
        stale_samples = comparison.filter("was_stale")
        if latest_version is not None:
            if stale_samples.isEmpty():
                return comparison
            records = filter_by_samples(records, stale_samples)
        run_id = f"run-{uuid.uuid4().hex}"

        def write_result_table(table_name: str, records: DataFrame) -> None:
            RESULT_TABLES[table_name](records).write.parquet(
                f"{self._folder(table_name)}/run_id={run_id}"
            )

        writers = [
            *extra_writers,
            *(partial(write_result_table, table_name) for table_name in RESULT_TABLES),
        ]
        run_concurrently(self.spark, *(partial(writer, records) for writer in writers))
        ledger.write(
            stale_samples.withColumn("run_id", lit(run_id)),
            0 if latest_version is None else latest_version + 1,
        )
        return comparison

    def read(self, table_name: str) -> DataFrame:
        """Return the current committed rows of one of the `RESULT_TABLES`."""
        return (
            self._all_runs(table_name)
            .join(self.ledger.read(), _RESULT_KEYS, "left_semi")
            .drop("run_id")
        )

    def overview(self) -> DataFrame:
        """Return one row per stored sample with its record count, summary features and distinct motif count."""
        n_motifs = (
            self._all_runs("motif_counts")
            .groupBy(*_RESULT_KEYS)
            .agg(count("*").alias("n_motifs"))
        )
        return (
            self.ledger.read()
            .join(self._all_runs("summary"), _RESULT_KEYS)
            .join(n_motifs, _RESULT_KEYS, "left")
            .fillna(0, "n_motifs")
            .drop("run_id", "fingerprint")
        )

    def _compare(self, records: DataFrame) -> DataFrame:
        # Summing record hashes makes the fingerprint order-independent but sensitive to duplicates.
        fingerprint = F.sum(xxhash64(*RECORD_FIELDS).cast("decimal(28, 0)"))
        current = records.groupBy("sample_id").agg(
            count("*").alias("n_records"), fingerprint.alias("fingerprint")
        )
        previous = self.ledger.read().selectExpr(
            "sample_id", "n_records AS n_records_before", "fingerprint AS known"
        )
        is_stale = expr(
            "n_records IS NOT NULL AND NOT (n_records <=> n_records_before AND fingerprint <=> known)"
        )
        return materialize(
            current.join(previous, "sample_id", "full").withColumn(
                "was_stale", is_stale
            )
        )

    def _folder(self, table_name: str) -> str:
        return f"{self.output}/{layout.SAMPLE_RESULTS}/{table_name}"

    def _all_runs(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self._folder(table_name))


def resume_extraction(spark: SparkSession, alignments: str, output: str) -> DataFrame:
    """Extract features for samples in an alignment table that are new or have changed since the last run."""
    return extract_changed_samples(read_alignments(spark, alignments), output)


def extract_changed_samples(records: DataFrame, output: str) -> DataFrame:
    """Update the stored results and return an overview of the input samples with the `action` taken for each."""
    store = ResultStore(records.sparkSession, output)
    is_new = col("n_records_before").isNull()
    action = when(is_new, "added").when(col("was_stale"), "redone").otherwise("skipped")
    actions = (
        store.update(records)
        .filter(col("n_records").isNotNull())
        .select("sample_id", action.alias("action"))
    )
    return actions.join(store.overview(), "sample_id")


def upsert_sample_records(records: DataFrame, output: str) -> DataFrame:
    """Upsert `records` into the stored cohort, replacing all previous records and results for those samples only.

    Returns the action taken for each sample. Idempotent: upserting the same records again writes nothing.
    """
    write_records = partial(replace_samples, path=f"{output}/{layout.SAMPLE_RECORDS}")
    comparison = ResultStore(records.sparkSession, output).update(
        records, write_records
    )
    old_count = col("n_records_before")
    action = (
        when(col("n_records").isNull(), "kept")
        .when(old_count.isNull(), "inserted")
        .otherwise("replaced")
    )
    return comparison.select(
        "sample_id",
        action.alias("action"),
        zeroifnull(old_count).alias("n_records_before"),
    )


def store_cohort(spark: SparkSession, alignments: str, output: str) -> DataFrame:
    """Upsert an alignment table's samples and their results into the stored cohort."""
    return upsert_sample_records(read_alignments(spark, alignments), output)


def merge_delivery(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge new `.sam` files into the stored cohort and return its overview with the `action` taken per sample."""
    actions_path = create_staging_folder(spark)
    with staging():
        new_records = stage_table(
            read_sam(spark, source).records.select("sample_id", *RECORD_FIELDS)
        )
        actions = stage_table(upsert_sample_records(new_records, output), actions_path)
    return actions.join(ResultStore(spark, output).overview(), "sample_id")
