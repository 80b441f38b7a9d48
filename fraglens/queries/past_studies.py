"""Recompute metrics for previous studies from their logged held-out predictions."""

from pyspark.sql import DataFrame, SparkSession

from fraglens.operators import reports, scoring
from fraglens.plans import results
from fraglens.sources.tables import read_table, table_path
from fraglens.workspace import materialize, new_folder


def _predictions_path(tables: str) -> str:
    return table_path(tables, "fold_predictions")


def _combinations_path(tables: str) -> str:
    return table_path(tables, "feature_combinations")


def _load_confusion_matrices(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.compute_fold_confusion_matrices(
        read_table(spark, tables, "fold_predictions")
    )


def fold_f1_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute F1 per logged fold and the mean across folds, which feature selection uses to score a replicate."""
    return scoring.compute_fold_scores(_load_confusion_matrices(spark, tables))


def replicate_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each replicate's confusion matrix and four metrics, pooled across folds as in final classification."""
    return scoring.compute_pooled_metrics(_load_confusion_matrices(spark, tables))


def combination_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the F1 mean and standard deviation per study and combination, for each model and the best model."""
    leaderboard_df = results.rebuild_leaderboards(
        spark,
        _predictions_path(tables),
        new_folder(spark, "leaderboards"),
        _combinations_path(tables),
    )
    return leaderboard_df.select(
        *scoring.COMBINATION_KEYS,
        "combination",
        "n_replicates",
        *scoring.SCORE_COLUMNS,
        "best_model"
    )


def best_combination(spark: SparkSession, tables: str) -> DataFrame:
    """Write each study's best feature set as JSON and read it back."""
    matrix_path = table_path(tables, "cohort_features")
    return results.rebuild_winners(
        spark,
        _predictions_path(tables),
        matrix_path,
        new_folder(spark, "winners"),
        _combinations_path(tables),
    )


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final metrics per classifier for each study's best combination, with their text report lines."""
    metrics_df = results.rebuild_reports(
        spark,
        _predictions_path(tables),
        new_folder(spark, "reports"),
        _combinations_path(tables),
    )
    return reports.build_metric_rows(metrics_df)


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each study's top three combinations, with the logistic regression metrics for the best one."""
    matrix_path = table_path(tables, "cohort_features")
    return results.rebuild_summaries(
        spark,
        _predictions_path(tables),
        matrix_path,
        new_folder(spark, "run-summary"),
        _combinations_path(tables),
    )


def selection_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how often each combination ranks at or near the top across replicates, to detect selection by chance."""
    return scoring.compute_rank_stability(_load_confusion_matrices(spark, tables))


def top_combination_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy and F1 per replicate for a majority-vote ensemble of each study's top four combinations."""
    leaderboard_df = scoring.build_leaderboard(
        _load_confusion_matrices(spark, tables),
        read_table(spark, tables, "feature_combinations"),
    )
    return scoring.compute_ensemble_scores(
        read_table(spark, tables, "fold_predictions"), materialize(leaderboard_df)
    )
