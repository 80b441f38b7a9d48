"""Compute scores, leaderboards and final metrics from held-out predictions.

Predictions are first aggregated to one confusion matrix per fold. Downstream steps handle a few thousand rows
per study regardless of sample count, and work for both logged and newly fitted models.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    row_number,
    when,
)

from fraglens.functions import metrics
from fraglens.functions.display import short_name
from fraglens.functions.metrics import CONFUSION_CELLS, METRICS, SCORE_DECIMALS
from fraglens.operators.joins import join_dimension

LOGISTIC = "LR"
FOREST = "RF"
# Model display names, in report order.
CLASSIFIER_NAMES = {LOGISTIC: "Logistic Regression", FOREST: "Random Forest"}

COMBINATION_KEYS = ["study_id", "combination_id"]
REPLICATE_KEYS = [*COMBINATION_KEYS, "model_name", "replicate_no"]
FOLD_KEYS = [*REPLICATE_KEYS, "fold_no"]

SCORE_COLUMNS = tuple(
    f"{model}_f1_{statistic}"
    for model in ("rf", "lr", "best")
    for statistic in ("mean", "sd")
)
METRIC_COLUMNS = tuple(
    f"{metric}_{statistic}" for metric in METRICS for statistic in ("mean", "sd")
)


def clean_predictions(predictions: DataFrame) -> DataFrame:
    """Drop rows of failed fits from a prediction log and deduplicate retried rows."""
    return predictions.filter(col("predicted_label").isNotNull()).distinct()


def compute_fold_confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Aggregate a prediction log into one confusion matrix per fold."""
    return (
        clean_predictions(predictions)
        .groupBy(*FOLD_KEYS)
        .agg(*metrics.confusion_counts())
    )


def compute_fold_scores(confusion_matrices: DataFrame) -> DataFrame:
    """Compute each fold's size and F1, plus the unweighted mean F1 across the folds of its replicate."""
    replicate_window = Window.partitionBy(*REPLICATE_KEYS)
    return confusion_matrices.select(
        *FOLD_KEYS, expr("tp + fp + fn + tn AS n"), metrics.f1()
    ).withColumns(
        {
            "n_folds": count("*").over(replicate_window).cast("int"),
            "mean_fold_f1": avg("f1").over(replicate_window),
        }
    )


def compute_pooled_metrics(confusion_matrices: DataFrame) -> DataFrame:
    """Sum each replicate's confusion matrices across folds and compute accuracy, precision, sensitivity and F1."""
    return (
        confusion_matrices.groupBy(*REPLICATE_KEYS)
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .select(
            "*",
            metrics.accuracy(),
            metrics.precision(),
            metrics.sensitivity(),
            metrics.f1(),
        )
    )


def _compute_replicate_scores(confusion_matrices: DataFrame) -> DataFrame:
    """Compute each model's mean fold F1 and the higher of the two, for replicates that have both models."""
    model = col("model_name")
    return (
        confusion_matrices.select(*FOLD_KEYS, metrics.f1())
        .groupBy(*COMBINATION_KEYS, "replicate_no")
        .agg(
            avg(when(model == FOREST, col("f1"))).alias("rf_f1"),
            avg(when(model == LOGISTIC, col("f1"))).alias("lr_f1"),
        )
        .dropna(subset=["rf_f1", "lr_f1"])
        .withColumn("best_f1", greatest("rf_f1", "lr_f1"))
    )


def build_leaderboard(
    confusion_matrices: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Aggregate replicate scores per study and combination, and inner join them to `combinations`.

    `place` ranks a study's combinations by `best_f1_mean`, breaking ties by lowest `combination_id`. When the two
    models tie, `best_model` is logistic regression because it is simpler.
    """
    rank_window = Window.partitionBy("study_id").orderBy(
        desc("best_f1_mean"), "combination_id"
    )
    return (
        _compute_replicate_scores(confusion_matrices)
        .groupBy(*COMBINATION_KEYS)
        .agg(
            count("*").cast("int").alias("n_replicates"),
            *metrics.mean_and_stddev_aggregates("rf_f1", "lr_f1", "best_f1"),
        )
        .join(combinations, "combination_id")
        .withColumn(
            "best_model",
            when(col("rf_f1_mean") > col("lr_f1_mean"), FOREST).otherwise(LOGISTIC),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def winners(leaderboard: DataFrame) -> DataFrame:
    """Return the top-ranked leaderboard row for each study."""
    return leaderboard.filter(col("place") == 1)


def compute_classifier_metrics(confusion_matrices: DataFrame) -> DataFrame:
    """Compute the mean and SD of the pooled metrics across replicates, per study, combination and `classifier`."""
    return (
        compute_pooled_metrics(
            confusion_matrices.filter(col("model_name").isin(*CLASSIFIER_NAMES))
        )
        .groupBy(*COMBINATION_KEYS, col("model_name").alias("classifier"))
        .agg(
            *metrics.mean_and_stddev_aggregates(*METRICS),
            count("*").cast("int").alias("n_replicates"),
        )
        .replace(CLASSIFIER_NAMES, subset="classifier")
    )


def compute_rank_stability(confusion_matrices: DataFrame) -> DataFrame:
    """Summarize each combination's rank across the replicates of its study. Tied combinations share a rank."""
    rank_window = Window.partitionBy("study_id", "replicate_no").orderBy(
        F.round("best_f1", SCORE_DECIMALS).desc()
    )
    rank = col("rank")
    return (
        _compute_replicate_scores(confusion_matrices)
        .withColumn("rank", F.rank().over(rank_window))
        .groupBy(*COMBINATION_KEYS)
        .agg(
            count("*").cast("int").alias("n_replicates"),
            count_if(rank == 1).cast("int").alias("n_first"),
            count_if(rank <= 3).cast("int").alias("n_top3"),
            avg(rank).alias("mean_rank"),
            F.min(rank).alias("best_rank"),
            F.max(rank).alias("worst_rank"),
        )
    )


def compute_ensemble_scores(
    predictions: DataFrame, leaderboard: DataFrame, n_voters: int = 4
) -> DataFrame:
    """Compute accuracy and F1 per replicate for a majority-vote ensemble of each study's top combinations.

    Each combination votes with its best model. A tied vote predicts the negative class.
    """
    voters = leaderboard.filter(col("place") <= n_voters).select(
        *COMBINATION_KEYS, col("best_model").alias("model_name")
    )
    votes = clean_predictions(join_dimension(predictions, voters, voters.columns))
    vote_margin = 2 * count_if(col("predicted_label") == 1) - count("*")
    return (
        votes.groupBy("study_id", "replicate_no", "sample_id")
        .agg(
            bool_or(col("true_label") == 1).cast("int").alias("true_label"),
            (vote_margin > 0).cast("int").alias("predicted_label"),
            (vote_margin == 0).alias("tied"),
        )
        .groupBy("study_id", "replicate_no")
        .agg(
            count("*").alias("n_samples"),
            count_if("tied").alias("n_tied"),
            *metrics.confusion_counts(),
        )
        .select(
            "study_id",
            "replicate_no",
            "n_samples",
            "n_tied",
            metrics.accuracy(),
            metrics.f1(),
        )
    )


def summarize_top_combinations(
    leaderboard: DataFrame, classification: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each study's top combinations with the final logistic regression metrics of its best combination."""
    rank_window = Window.partitionBy("study_id").orderBy(
        desc("best_f1_mean"), "combination_id"
    )
    logistic_metrics = classification.filter(
        col("classifier") == CLASSIFIER_NAMES[LOGISTIC]
    )
    return (
        leaderboard.select(
            "study_id",
            row_number().over(rank_window).alias("place"),
            "combination_id",
            "combination",
            short_name(col("combination")).alias("short_name"),
            "n_features",
            "best_f1_mean",
        )
        .filter(col("place") <= top_n)
        .join(logistic_metrics.select("study_id", *METRIC_COLUMNS), "study_id", "left")
    )
