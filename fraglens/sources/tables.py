"""Schemas and readers for the Parquet tables in a study folder."""

from pyspark.sql import DataFrame, SparkSession

# The eleven mandatory fields of a SAM record in order, followed by its optional tags.
RECORD_FIELDS = {
    "qname": "string",
    "flag": "int",
    "rname": "string",
    "pos": "bigint",
    "mapq": "int",
    "cigar": "string",
    "rnext": "string",
    "pnext": "bigint",
    "tlen": "int",
    "seq": "string",
    "qual": "string",
    "tags": "array<string>",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)

SCHEMAS = {
    "alignments": f"sample_id string, {RECORD_SCHEMA}, sequenced_at timestamp_ntz",
    "panel_alignments": "sample_id string, qname string, flag int, rname string, pos bigint, tlen int",
    "sam_lines": "file_name string, line_no bigint, line_text string",
    "bam_files": "file_name string, file_bytes binary",
    "sample_sheet": (
        "row_id bigint, run string, disease_status string, age int, tissue string, site string, note string"
    ),
    "stage_files": "file_name string, file_text string",
    "fold_predictions": (
        "study_id bigint, combination_id bigint, model_name string, replicate_no int, fold_no int, "
        "sample_id string, true_label int, predicted_label int"
    ),
    "feature_combinations": "combination_id bigint, combination string, feature_groups array<string>",
    "feature_configs": "config_id bigint, json_text string",
    "genome_regions": (
        "region_id bigint, kind string, region_name string, contig string, start_pos bigint, end_pos bigint, "
        "strand string"
    ),
    "genome_bins": "contig string, bin_no bigint, bin_length bigint, mappability double",
}


def table_path(study_folder: str, table_name: str) -> str:
    return f"{str(study_folder).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from any path using the schema declared for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, study_folder: str, table_name: str) -> DataFrame:
    """Read the named table from `study_folder`."""
    return read_with_schema(spark, table_path(study_folder, table_name), table_name)
