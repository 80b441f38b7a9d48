"""Write leaderboards, best feature sets and final metrics, or rebuild them from logged predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraglens.features import get_output_feature_names
from fraglens.models.selection import STUDY_ID
from fraglens.operators import reports, scoring
from fraglens.operators.combinations import resolve_feature_lists
from fraglens.plans import layout
from fraglens.sources.delimited import read_csv
from fraglens.sources.feature_sets import write_configs, read_combinations
from fraglens.sources.matrix import read_matrix
from fraglens.sources.sinks import write_and_reload_csv, write_csv, write_result
from fraglens.sources.tables import read_with_schema
from fraglens.workspace import materialize, run_concurrently

_LEADERBOARD_SCHEMA = "study_id bigint, combination_id bigint, combination string, n_features int, best_f1_mean double"
_METRICS_SCHEMA = ", ".join(f"{column} double" for column in scoring.METRIC_COLUMNS)
_CLASSIFICATION_SCHEMA = (
    "study_id bigint, classifier string, combination string, n_features int, n_samples bigint, n_als bigint, "
    f"{_METRICS_SCHEMA}, n_replicates int"
)
# Legacy column names for the final metrics, expected by consumers of older result files.
LEGACY_CLASSIFICATION_HEADER = {
    "classifier": "Classifier",
    "combination": "Feature_Combination",
    "n_features": "N_Features",
    "accuracy_mean": "Accuracy_Mean",
    "accuracy_sd": "Accuracy_SD",
    "precision_mean": "Precision_Mean",
    "precision_sd": "Precision_SD",
    "sensitivity_mean": "Sensitivity_Mean",
    "sensitivity_sd": "Sensitivity_SD",
    "f1_mean": "F1_Mean",
    "f1_sd": "F1_SD",
    "n_replicates": "N_Replicates",
}


def _get_description_columns(board: DataFrame) -> list[str]:
    return [name for name in ("combination", "n_features") if name in board.columns]


def write_leaderboard(board: DataFrame, output: str) -> None:
    description_columns = _get_description_columns(board)
    leaderboard_df = board.select(
        *scoring.COMBINATION_KEYS,
        *description_columns,
        "n_replicates",
        *scoring.SCORE_COLUMNS,
        "best_model",
    )
    write_csv(
        leaderboard_df.sortWithinPartitions(*scoring.COMBINATION_KEYS),
        f"{output}/{layout.LEADERBOARD}",
    )


def publish_winners(board: DataFrame, output: str) -> DataFrame:
    return write_configs(scoring.winners(board), f"{output}/{layout.BEST_FEATURES}")


def _write_classification(
    metrics_df: DataFrame, output: str, legacy_headers: bool = False
) -> None:
    """Write the final metrics as CSV. Legacy output is partitioned by study because its header has no study ID."""
    path = f"{output}/{layout.CLASSIFICATION}"
    output_df = metrics_df.repartition("study_id").sortWithinPartitions(
        "study_id", "classifier"
    )
    if not legacy_headers:
        write_csv(output_df, path)
        return
    output_df = output_df.selectExpr(
        "study_id",
        *(
            f"{name} AS {legacy_name}"
            for name, legacy_name in LEGACY_CLASSIFICATION_HEADER.items()
        ),
    )
    if metrics_df.isEmpty():
        write_csv(output_df.drop("study_id"), path)
    else:
        write_csv(output_df, path, by=["study_id"])


def publish_classification(
    classification: DataFrame, output: str, legacy_headers: bool = False
) -> DataFrame:
    """Write the final metrics as CSV and as one text report per study, and return the metrics."""
    metrics_df = materialize(classification)
    reports_df = reports.render_reports(metrics_df)
    run_concurrently(
        metrics_df.sparkSession,
        lambda: _write_classification(metrics_df, output, legacy_headers),
        lambda: write_result(
            reports_df,
            f"{output}/{layout.CLASSIFICATION_REPORT}",
            "text",
            by=["study_id"],
        ),
    )
    return metrics_df


def read_classification(spark: SparkSession, path: str) -> DataFrame:
    """Read the final metrics from a CSV with either current or legacy headers."""
    optional_columns = (
        "study_id",
        "combination",
        "n_features",
        "n_samples",
        "n_als",
        "n_replicates",
    )
    column_aliases = {
        legacy_name.lower(): name
        for name, legacy_name in LEGACY_CLASSIFICATION_HEADER.items()
    }
    return read_csv(
        spark, path, _CLASSIFICATION_SCHEMA, optional_columns, synonyms=column_aliases
    ).fillna(STUDY_ID, "study_id")


def summarize_runs(
    spark: SparkSession, leaderboard: str, classification: str, output: str
) -> DataFrame:
    """Write each study's top three feature sets and the best set's final metrics, using the two input CSVs."""
    leaderboard_df = read_csv(
        spark,
        leaderboard,
        _LEADERBOARD_SCHEMA,
        ["study_id"],
        row_number="combination_id",
    )
    summary_df = scoring.summarize_top_combinations(
        leaderboard_df.fillna(STUDY_ID, "study_id"),
        read_classification(spark, classification),
    )
    return write_and_reload_csv(summary_df, f"{output}/{layout.RUN_SUMMARY}")


def _load_confusion_matrices(spark: SparkSession, predictions: str) -> DataFrame:
    return scoring.compute_fold_confusion_matrices(
        read_with_schema(spark, predictions, "fold_predictions")
    )


def _load_combination_features(
    spark: SparkSession, combinations: str | None, matrix: str
) -> DataFrame:
    return resolve_feature_lists(
        read_combinations(spark, combinations), read_matrix(spark, matrix).features
    )


def _compute_best_combination_metrics(
    confusion_df: DataFrame, board: DataFrame
) -> DataFrame:
    best_combinations_df = scoring.winners(board).select(
        *scoring.COMBINATION_KEYS, *_get_description_columns(board)
    )
    metrics_df = scoring.compute_classifier_metrics(confusion_df).join(
        best_combinations_df, scoring.COMBINATION_KEYS
    )
    return metrics_df.select(
        "study_id",
        "classifier",
        *_get_description_columns(board),
        *scoring.METRIC_COLUMNS,
        "n_replicates",
    )


def rebuild_leaderboards(
    spark: SparkSession, predictions: str, output: str, combinations: str | None = None
) -> DataFrame:
    """Write each study's leaderboard from a prediction log, without refitting the models."""
    combinations_df = read_combinations(spark, combinations).select(
        "combination_id", "combination"
    )
    leaderboard_df = materialize(
        scoring.build_leaderboard(
            _load_confusion_matrices(spark, predictions), combinations_df
        )
    )
    write_leaderboard(leaderboard_df, output)
    return leaderboard_df


def rebuild_winners(
    spark: SparkSession,
    predictions: str,
    matrix: str,
    output: str,
    combinations: str | None = None,
) -> DataFrame:
    """Write each study's best feature set as JSON from a prediction log. Feature names are read from `matrix`."""
    combinations_df = _load_combination_features(spark, combinations, matrix)
    return publish_winners(
        scoring.build_leaderboard(
            _load_confusion_matrices(spark, predictions), combinations_df
        ),
        output,
    )


def rebuild_reports(
    spark: SparkSession, predictions: str, output: str, combinations: str | None = None
) -> DataFrame:
    """Write the final metrics and text report for each study's best feature set from a prediction log."""
    confusion_df = materialize(_load_confusion_matrices(spark, predictions))
    leaderboard_df = scoring.build_leaderboard(
        confusion_df, read_combinations(spark, combinations)
    )
    return publish_classification(
        _compute_best_combination_metrics(confusion_df, leaderboard_df), output
    )


def rebuild_legacy_results(
    spark: SparkSession,
    predictions: str,
    matrix: str,
    output: str,
    combinations: str | None = None,
) -> DataFrame:
    """Write each study's best feature set and final metrics from a prediction log, using legacy names."""
    feature_names = get_output_feature_names(
        read_matrix(spark, matrix).features, legacy_headers=True
    )
    combinations_df = resolve_feature_lists(
        read_combinations(spark, combinations), feature_names
    )
    confusion_df = materialize(_load_confusion_matrices(spark, predictions))
    leaderboard_df = materialize(
        scoring.build_leaderboard(confusion_df, combinations_df)
    )
    publish_metrics = partial(
        publish_classification,
        _compute_best_combination_metrics(confusion_df, leaderboard_df),
        output,
        legacy_headers=True,
    )
    return run_concurrently(
        spark, publish_metrics, partial(publish_winners, leaderboard_df, output)
    )[0]


def rebuild_summaries(
    spark: SparkSession,
    predictions: str,
    matrix: str,
    output: str,
    combinations: str | None = None,
) -> DataFrame:
    """Write each study's leaderboard, final metrics and run summary from a prediction log, and return the summary."""
    confusion_df = materialize(_load_confusion_matrices(spark, predictions))
    leaderboard_df = scoring.build_leaderboard(
        confusion_df, _load_combination_features(spark, combinations, matrix)
    )
    run_concurrently(
        spark,
        lambda: write_leaderboard(leaderboard_df, output),
        lambda: _write_classification(
            _compute_best_combination_metrics(confusion_df, leaderboard_df), output
        ),
    )
    return summarize_runs(
        spark,
        f"{output}/{layout.LEADERBOARD}",
        f"{output}/{layout.CLASSIFICATION}",
        output,
    )
