"""Out-of-fold predictions from both classifiers for one set of folds, using distributed training for every fit."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit

from fraglens.functions import metrics
from fraglens.functions.scalars import array_literal
from fraglens.models import forest, logistic
from fraglens.models.cohort import N_FOLDS, Cohort, FitSpec
from fraglens.models.scaling import FoldMoments, Scaling
from fraglens.operators.scoring import FOREST, LOGISTIC
from fraglens.workspace import create_literal_df, run_concurrently

_PREDICTION_SCHEMA = "sample_id string, label int, probability double, fit_no int"


def predict_logistic_out_of_fold(
    cohort: Cohort, scalings: dict[FitSpec, Scaling]
) -> DataFrame:
    """Train the fits together and predict each one's held-out fold. `fit_no` is the fit's index in `scalings`."""
    models = logistic.fit_logistic(cohort, scalings)
    held_out_folds = array_literal(
        [
            {"fit_no": i, "replicate_no": fit.replicate_no, "fold_no": fit.fold_no}
            for i, fit in enumerate(models)
        ],
        "struct<fit_no: int, replicate_no: int, fold_no: int>",
    )
    matching_fits = F.filter(
        held_out_folds, lambda fit: get("folds", fit["replicate_no"]) == fit["fold_no"]
    )
    probability = logistic.predict_case_probability(
        list(models.values()), col("fit_no")
    )
    scored_df = cohort.rows.withColumn(
        "fit_no", explode(matching_fits["fit_no"])
    ).withColumn("probability", probability)
    return _format_predictions(scored_df, LOGISTIC)


def forest_predictions(cohort: Cohort, fits: Sequence[FitSpec]) -> DataFrame:
    """Train the fits concurrently and predict each one's held-out fold. `fit_no` is the fit's index in `fits`."""
    spark = cohort.rows.sparkSession
    fold_dfs = run_concurrently(
        spark, *(partial(forest.predict_held_out, cohort, fit) for fit in fits)
    )
    indexed_dfs = (
        df.withColumn("fit_no", lit(fit_no)) for fit_no, df in enumerate(fold_dfs)
    )
    empty_df = create_literal_df(spark, [], _PREDICTION_SCHEMA)
    return _format_predictions(
        reduce(DataFrame.unionByName, indexed_dfs, empty_df), FOREST
    )


def _format_predictions(scored_df: DataFrame, model_name: str) -> DataFrame:
    return scored_df.select(
        "sample_id",
        lit(model_name).alias("model_name"),
        "fit_no",
        col("label").alias("true_label"),
        "probability",
        metrics.predicted_label(col("probability")).alias("predicted_label"),
    )


def out_of_fold_predictions(cohort: Cohort) -> DataFrame:
    """Return a probability per sample and model for the first replicate, with no leakage from the sample's fold."""
    fits = cohort.fold_fits(cohort.all_columns)[:N_FOLDS]

    def predict_logistic() -> DataFrame:
        moments = FoldMoments(cohort)
        return predict_logistic_out_of_fold(
            cohort, {fit: moments.training_scaling(fit) for fit in fits}
        )

    logistic_df, forest_df = run_concurrently(
        cohort.rows.sparkSession,
        predict_logistic,
        partial(forest_predictions, cohort, fits),
    )
    return logistic_df.unionByName(forest_df).withColumnRenamed("fit_no", "fold_no")


def forest_confusion_matrix(cohort: Cohort) -> DataFrame:
    """Return the forest's four confusion matrix cells and its accuracy over the folds of the first replicate."""
    predictions = forest_predictions(
        cohort, cohort.fold_fits(cohort.all_columns)[:N_FOLDS]
    )
    unpivot_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (true_label, predicted_label, n)"
    n_true = expr("if(true_label = 1, tp + fn, tn + fp) AS n_true")
    return (
        predictions.groupBy("model_name")
        .agg(*metrics.confusion_counts())
        .selectExpr("*", unpivot_expr)
        .select("true_label", "predicted_label", "n", n_true, metrics.accuracy())
    )
