"""Jobs that ingest alignment files and the sample sheet into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators.read_qc import downsample
from fraglens.operators.samples import get_latest_entries
from fraglens.plans import layout
from fraglens.sources.alignments import (
    publish_by_sample,
    publish_quarantined_rows,
    read_alignments,
)
from fraglens.sources.bam import read_bam
from fraglens.sources.sam import read_sam
from fraglens.sources.sample_sheet import OPTIONAL_COLUMNS, read_sample_sheet
from fraglens.sources.sinks import publish_table
from fraglens.sources.storage import count_files, is_parquet
from fraglens.workspace import run_concurrently, staging


def detect_delivery_format(spark: SparkSession, source: str) -> str:
    """Return the format of a folder or table, 'sam' or 'bam'. Raises ValueError if a folder has both or neither."""
    if is_parquet(source):
        return "bam" if "file_bytes" in spark.read.parquet(source).columns else "sam"
    scans = {
        ext: spark.read.load(source, "binaryFile", pathGlobFilter=f"*.{ext}")
        for ext in ("sam", "bam")
    }
    formats = [ext for ext, scan in scans.items() if count_files(scan)]
    if len(formats) != 1:
        raise ValueError(
            f"{source} has to hold either .sam or .bam files, or the file format has to be given"
        )
    return formats[0]


def _publish_delivery(
    records: DataFrame,
    rejected_df: DataFrame,
    depths: DataFrame,
    quarantine_name: str,
    output: str,
) -> DataFrame:
    alignments, _ = run_concurrently(
        records.sparkSession,
        lambda: publish_by_sample(records, f"{output}/{layout.ALIGNMENTS}", depths),
        lambda: publish_quarantined_rows(rejected_df, f"{output}/{quarantine_name}"),
    )
    return alignments


@staging()
def ingest_sam(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load `.sam` files into the alignment table and return it. Malformed lines are quarantined."""
    return _publish_delivery(*read_sam(spark, source), layout.QUARANTINE, output)


@staging()
def validate_sam(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate `.sam` files without ingesting them. Publishes and returns the quarantine table of malformed lines."""
    return publish_quarantined_rows(
        read_sam(spark, source).rejected, f"{output}/{layout.QUARANTINE}"
    ).drop("sample_id")


@staging()
def ingest_bam(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load `.bam` files into the alignment table and return it. Corrupt files are skipped and listed separately."""
    return _publish_delivery(*read_bam(spark, source), layout.DAMAGED_FILES, output)


def read_labels(spark: SparkSession, sheet: str) -> DataFrame:
    """Return the latest sample sheet entry for each sequencing run."""
    return get_latest_entries(read_sample_sheet(spark, sheet))


def load_sample_sheet(spark: SparkSession, sheet: str, output: str) -> DataFrame:
    """Publish and return a label table with the latest sample sheet entry for each sample."""
    columns = [
        "sample_id",
        "disease_status",
        "label",
        *OPTIONAL_COLUMNS,
        "n_rows",
        "conflicting",
    ]
    return publish_table(
        read_labels(spark, sheet).select(*columns), f"{output}/{layout.LABELS}"
    )


def downsample_alignments(
    spark: SparkSession, alignments: str, output: str, target: int | None = None
) -> DataFrame:
    """Downsample high-depth samples to `target` read names (default: median depth) and return the new table."""
    downsampled_df = downsample(read_alignments(spark, alignments), target)
    return publish_table(downsampled_df, f"{output}/{layout.DOWNSAMPLED_ALIGNMENTS}")
