"""Deduplicate the sample sheet to the latest entry per sample and validate the cohort against it."""

import string
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    regexp_replace,
    translate,
    trim,
    when,
)

from fraglens.functions.labels import (
    CASE,
    CONTROL,
    comparison_class,
    coverage_class,
    modelling_label,
)

SHEET_FIELDS = ("disease_status", "age", "tissue", "site", "note")


def get_latest_entries(sheet: DataFrame) -> DataFrame:
    """Return the latest sample sheet row for each run. Supports streaming DataFrames.

    Nulls in the latest row override earlier values, which allows a status to be cleared. `conflicting` flags runs
    with more than one distinct status, counting null as a status.
    """
    status = col("disease_status")
    is_partially_null = count(status).between(1, count("*") - 1)
    return (
        sheet.filter(col("run").isNotNull())
        .groupBy(col("run").alias("sample_id"))
        .agg(
            *(max_by(field, "row_id").alias(field) for field in SHEET_FIELDS),
            F.max("row_id").alias("row_id"),
            count("*").alias("n_rows"),
            (is_partially_null | ~F.min(status).eqNullSafe(F.max(status))).alias(
                "conflicting"
            ),
        )
        .withColumn("label", modelling_label())
    )


def select_comparison_samples(labels: DataFrame) -> DataFrame:
    """Return `sample_id` and `class_name` for the samples included in statistical comparisons."""
    return _assign_classes(labels, comparison_class())


def select_coverage_samples(labels: DataFrame) -> DataFrame:
    """Return `sample_id` and `class_name` for the samples included in coverage tracks."""
    return _assign_classes(labels, coverage_class())


def _assign_classes(labels: DataFrame, class_expr: Column) -> DataFrame:
    return labels.select("sample_id", class_expr.alias("class_name")).filter(
        col("class_name").isNotNull()
    )


def class_counts(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """Count cases, controls and dropped samples under each label rule."""
    sheet_entries = labels.select(
        "sample_id", "disease_status", coverage_class().alias("coverage_class")
    )
    control_conditions = {
        "modelling": modelling_label() == 0,
        "comparison": comparison_class() == CONTROL,
        "coverage": col("coverage_class") == CONTROL,
    }
    totals = samples.join(sheet_entries, "sample_id", "left").agg(
        count("*").alias("n_samples"),
        count_if(col("disease_status") == CASE).alias("n_als"),
        *(
            count_if(condition).alias(rule)
            for rule, condition in control_conditions.items()
        ),
    )
    return totals.unpivot(
        ["n_samples", "n_als"], list(control_conditions), "label_rule", "n_ctrl"
    ).selectExpr(
        "label_rule", "n_als", "n_ctrl", "n_samples - n_als - n_ctrl AS n_dropped"
    )


def audit_samples(
    files: DataFrame, labels: DataFrame, required_files: Mapping[str, str]
) -> DataFrame:
    """Report whether each sample ID in the files or the sample sheet would be merged and labelled.

    `files` has `sample_id` and `kind`, and `required_files` maps each output presence column to a file kind. For an
    ID missing from the sheet, `similar_run` suggests a run with the same normalized ID.
    """
    file_presence = files.groupBy("sample_id").agg(
        *(
            bool_or(col("kind") == kind).alias(column)
            for column, kind in required_files.items()
        )
    )
    sheet_entries = labels.select(
        "sample_id", "disease_status", lit(True).alias("in_sheet")
    )
    run_lookup = labels.groupBy(_normalized_sample_id().alias("spelling")).agg(
        F.min("sample_id").alias("similar_run")
    )

    presence_flags = [col(column) for column in required_files]
    in_sheet = col("in_sheet")
    verdict = (
        when(~reduce(or_, presence_flags), "no_files")
        .when(~reduce(and_, presence_flags), "incomplete")
        .when(~in_sheet, "not_in_sheet")
        .when(comparison_class().isNull(), "bad_status")
        .otherwise("ok")
    )
    return (
        file_presence.join(sheet_entries, "sample_id", "full")
        .fillna(False, [*required_files, "in_sheet"])
        .withColumn("spelling", _normalized_sample_id())
        .join(run_lookup, "spelling", "left")
        .select(
            "sample_id",
            *required_files,
            "in_sheet",
            verdict.alias("verdict"),
            when(~in_sheet, col("similar_run")).alias("similar_run"),
        )
    )


def _normalized_sample_id() -> Column:
    """Trim the sample ID, strip its version suffix and uppercase its ASCII letters."""
    base_id = regexp_replace(trim("sample_id"), r"\.[0-9]+\z", "")
    return translate(base_id, string.ascii_lowercase, string.ascii_uppercase)
