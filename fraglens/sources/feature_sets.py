"""Feature set I/O: the feature combination grid and saved JSON configs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    forall,
    format_string,
    from_json,
    regexp_extract,
    row_number,
    schema_of_variant,
    size,
    struct,
    when,
)

from fraglens.functions.scalars import array_literal, with_pushdown_barrier
from fraglens.sources.sinks import write_result
from fraglens.sources.storage import is_parquet
from fraglens.sources.tables import SCHEMAS, read_with_schema
from fraglens.workspace import create_literal_df

# Default combinations for a study to compare, mapping each name to its feature groups in grid order.
STANDARD_COMBINATIONS = {
    "Insert Size Only": ["insert_size"],
    "Motifs Only": ["motifs"],
    "Methylation Only": ["methylation"],
    "Positions Only": ["positions"],
    "Insert + Motifs": ["insert_size", "motifs"],
    "Insert + Methylation": ["insert_size", "methylation"],
    "Insert + Positions": ["insert_size", "positions"],
    "Motifs + Methylation": ["motifs", "methylation"],
    "Insert + Motifs + Methylation": ["insert_size", "motifs", "methylation"],
    "All Features (No Positions)": ["insert_size", "motifs", "methylation"],
    "All Features (With Positions)": [
        "insert_size",
        "motifs",
        "methylation",
        "positions",
    ],
}

# Fields are parsed as variants because a string type would also coerce numbers and objects to text.
_CONFIG_SCHEMA = "struct<combination: variant, features: variant>"
_JSON_OBJECT_SCHEMA = "struct<combination: string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_combinations(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the combination grid from a Parquet table, or return the default grid if no path is given."""
    if path:
        return read_with_schema(spark, path, "feature_combinations")
    rows = [
        (index, *combination)
        for index, combination in enumerate(STANDARD_COMBINATIONS.items(), start=1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["feature_combinations"])


def read_configs(
    spark: SparkSession, path: str, study_id: int | None = None
) -> DataFrame:
    """Read saved feature configs as `config_id` and `json_text`. The latest config has the highest id.

    `path` is a JSON file, a folder of JSON files or a Parquet table of JSON strings. Multiline files are supported.
    For a folder written by `write_configs`, `study_id` selects that study's partition.
    """
    if is_parquet(path):
        return read_with_schema(spark, path, "feature_configs")
    files = _json_files(
        spark, path if study_id is None else f"{path}/study_id={study_id}"
    )
    file_ranks = files.select(
        "file_path",
        row_number().over(Window.orderBy("modified", "file_path")).alias("age"),
    )
    return files.join(file_ranks, "file_path").select(
        col("age").cast("bigint").alias("config_id"), "json_text"
    )


def _json_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified",
        "value AS json_text",
    )


def validate_configs(configs: DataFrame, known_features: Sequence[str]) -> DataFrame:
    """Parse and validate configs, setting `verdict` to 'bad_json', 'incomplete', 'unknown_features' or 'ok'."""
    # Spark ignores trailing content after a JSON value. Requiring the text to parse both as an object member's
    # value and as the only element of an array rules out trailing content.
    as_member = _parse_config_json('{"config": %s}', _JSON_OBJECT_SCHEMA)
    as_element = _parse_config_json('{"config": [%s]}', f"array<{_JSON_OBJECT_SCHEMA}>")
    config = from_json("json_text", _CONFIG_SCHEMA)
    parse_results = struct(
        as_member.alias("member"), as_element.alias("element"), config.alias("config")
    )
    parsed = configs.select(
        "config_id", with_pushdown_barrier(parse_results).alias("readings")
    ).select("config_id", "readings.*")
    is_object = expr(
        "member.broken IS NULL AND element.broken IS NULL AND member.config IS NOT NULL AND size(element.config) <=> 1"
    )

    raw_combination = col("config.combination")
    raw_features = col("config.features")
    features = raw_features.try_cast("array<string>")
    is_complete = (
        is_object
        & (schema_of_variant(raw_combination) == "STRING")
        & (schema_of_variant(raw_features) == "ARRAY<STRING>")
        & forall(features, lambda feature: feature.isNotNull())
    )
    unknown_features = F.filter(
        "features",
        lambda feature: ~array_contains(array_literal(known_features), feature),
    )
    status = (
        when(~col("is_object"), "bad_json")
        .when(col("features").isNull(), "incomplete")
        .when(size(unknown_features) > 0, "unknown_features")
        .otherwise("ok")
    )
    return parsed.select(
        "config_id",
        is_object.alias("is_object"),
        when(is_complete, raw_combination.try_cast("string")).alias("combination"),
        when(is_complete, features).alias("features"),
    ).select(
        "config_id",
        status.alias("verdict"),
        "combination",
        "features",
        unknown_features.alias("unknown_features"),
    )


def _parse_config_json(template: str, config_type: str) -> Column:
    return from_json(
        format_string(template, "json_text"),
        f"config {config_type}, broken string",
        _STRICT_JSON_OPTIONS,
    )


def write_configs(best_combinations: DataFrame, path: str) -> DataFrame:
    """Write each study's best combination as a JSON config under `study_id=<id>`, and read the configs back."""
    configs = best_combinations.selectExpr(
        "study_id",
        "combination_id",
        "combination",
        "features",
        "best_f1_mean AS f1_score_mean",
        "n_replicates",
    )
    write_result(configs, path, "json", by=["study_id"])
    study_id = (
        regexp_extract("file_path", r"/study_id=([^/]*)/[^/]*\z", 1)
        .cast("bigint")
        .alias("study_id")
    )
    config = from_json("json_text", configs.drop("study_id").schema).alias("config")
    return (
        _json_files(best_combinations.sparkSession, path)
        .select(study_id, config)
        .select("study_id", "config.*")
    )
