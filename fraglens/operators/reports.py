"""Human-readable reports built from a classification table with one row per study and classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
)

from fraglens.functions.display import format_metric_line

# Metric display names, in report order.
METRIC_TITLES = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "sensitivity": "Sensitivity",
    "f1": "F1-Score",
}

# Text report layout: class counts, the feature set, and a heading per classifier.
COHORT_TEMPLATE = "Dataset: %d samples\n  ALS: %d samples\n  Control: %d samples"
FEATURE_SET_TEMPLATE = "Feature Combination: %s"
FEATURE_COUNT_TEMPLATE = "Total features: %d"
REPLICATES_TEMPLATE = "Replicates: %d"
HEADING_SEPARATOR = "=" * 60


def build_metric_rows(classification: DataFrame) -> DataFrame:
    """Unpivot to one row per study, classifier and metric, with a formatted report line."""
    metrics = [
        struct(
            lit(title).alias("metric"),
            col(f"{metric}_mean").alias("metric_mean"),
            col(f"{metric}_sd").alias("metric_sd"),
        )
        for metric, title in METRIC_TITLES.items()
    ]
    return classification.select("*", inline(array(*metrics))).select(
        "study_id",
        "classifier",
        "metric",
        "combination",
        "n_replicates",
        "metric_mean",
        "metric_sd",
        format_metric_line(col("metric"), col("metric_mean"), col("metric_sd")).alias(
            "report_line"
        ),
    )


def render_reports(classification: DataFrame) -> DataFrame:
    """Render each study's report as `text`, including class and feature counts if those columns are present."""
    lines = [
        format_metric_line(lit(title), col(f"{metric}_mean"), col(f"{metric}_sd"))
        for metric, title in METRIC_TITLES.items()
    ]
    section = concat_ws(
        "\n", lit(HEADING_SEPARATOR), "classifier", lit(HEADING_SEPARATOR), *lines
    )
    # Sections sort by classifier name, which puts logistic regression first.
    text = concat_ws(
        "\n\n",
        *_build_report_header(classification.columns),
        sort_array(collect_list(section)),
    )
    return classification.groupBy("study_id").agg(text.alias("text"))


def _build_report_header(columns: list[str]) -> list[Column]:
    paragraphs = []
    if "n_samples" in columns:
        n_samples = F.max("n_samples")
        n_cases = F.max("n_als")
        paragraphs.append(
            format_string(COHORT_TEMPLATE, n_samples, n_cases, n_samples - n_cases)
        )
    templates = {
        "combination": FEATURE_SET_TEMPLATE,
        "n_features": FEATURE_COUNT_TEMPLATE,
        "n_replicates": REPLICATES_TEMPLATE,
    }
    lines = [
        format_string(template, F.max(column))
        for column, template in templates.items()
        if column in columns
    ]
    return [*paragraphs, concat_ws("\n", *lines)]
