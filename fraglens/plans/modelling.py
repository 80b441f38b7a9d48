"""Jobs that fit classifiers to a feature matrix."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from fraglens.features import FeatureMatrix, is_complete
from fraglens.functions.labels import CASE, CONTROL, comparison_class
from fraglens.models import logistic, selection, validation
from fraglens.models.cohort import (
    N_REPLICATES,
    Cohort,
    FitSpec,
    get_labelled_samples,
    assign_stratified_folds,
)
from fraglens.models.grid import MAX_TRAINING_SAMPLES
from fraglens.models.scaling import FoldMoments
from fraglens.operators.combinations import resolve_feature_lists
from fraglens.plans import layout, results
from fraglens.sources.feature_sets import (
    validate_configs,
    read_combinations,
    read_configs,
)
from fraglens.sources.matrix import read_matrix
from fraglens.sources.sinks import publish_table
from fraglens.workspace import create_literal_df, materialize, run_concurrently

log = logging.getLogger(__name__)


def assign_folds(
    spark: SparkSession, matrix: str, output: str, replicates: int = N_REPLICATES
) -> DataFrame:
    """Publish and return the cross-validation fold assignments for a feature matrix."""
    folds = assign_stratified_folds(
        get_labelled_samples(read_matrix(spark, matrix)), replicates
    )
    return publish_table(folds, f"{output}/{layout.FOLDS}")


def select_features(
    spark: SparkSession,
    matrix: str,
    output: str,
    combinations: str | None = None,
    replicates: int = N_REPLICATES,
    scale_per_fold: bool = False,
    max_training_samples: int = MAX_TRAINING_SAMPLES,
) -> DataFrame:
    """Rank feature-set combinations by cross-validated F1, publish the leaderboard and save the best set as JSON.

    Every sample is scored, but each model is trained on at most `max_training_samples` samples.
    """
    options = {
        "scale_per_fold": scale_per_fold,
        "max_training_samples": max_training_samples,
    }
    cohort = Cohort.of(read_matrix(spark, matrix), replicates)
    candidates = resolve_feature_lists(
        read_combinations(spark, combinations), cohort.features
    )
    leaderboard = materialize(
        selection.rank_feature_sets(cohort, candidates, **options)
    )
    writers = (results.write_leaderboard, results.publish_winners)
    run_concurrently(
        spark, *(partial(writer, leaderboard, output) for writer in writers)
    )
    return leaderboard


def classify(
    spark: SparkSession,
    matrix: str,
    feature_sets: str,
    output: str,
    replicates: int = N_REPLICATES,
    scale_per_fold: bool = False,
    max_training_samples: int = MAX_TRAINING_SAMPLES,
    study_id: int | None = None,
    legacy_headers: bool = False,
) -> DataFrame:
    """Evaluate both classifiers on the latest saved feature set compatible with the matrix and publish the results.

    If `feature_sets` contains the best feature sets from multiple studies, `study_id` selects which study to use.
    """
    cohort = Cohort.of(read_matrix(spark, matrix), replicates)
    valid_configs = validate_configs(
        read_configs(spark, feature_sets, study_id), cohort.features
    ).filter("verdict = 'ok'")
    latest_config = (
        valid_configs.select("config_id", "combination", "features")
        .orderBy(desc("config_id"))
        .take(1)
    )
    if not latest_config:
        log.warning("%s holds no feature set that fits the matrix", feature_sets)
    config_df = create_literal_df(
        spark,
        latest_config,
        "combination_id bigint, combination string, features array<string>",
    )
    options = {
        "scale_per_fold": scale_per_fold,
        "max_training_samples": max_training_samples,
    }
    metrics = selection.evaluate_feature_sets(cohort, config_df, **options)
    return results.publish_classification(metrics, output, legacy_headers)


def predict_out_of_fold(spark: SparkSession, matrix: str, output: str) -> DataFrame:
    """Publish each sample's fold and its out-of-fold probabilities from both classifiers."""
    predictions = validation.out_of_fold_predictions(
        Cohort.of(read_matrix(spark, matrix), n_replicates=1)
    )
    return publish_table(predictions, f"{output}/{layout.PREDICTIONS}")


def train_logistic(
    spark: SparkSession, matrix: str, output: str, known_only: bool = False
) -> DataFrame:
    """Fit a logistic regression on the full cohort and save it with its feature order and scaling.

    Samples that are neither case nor control are treated as controls, or excluded if `known_only` is set.
    """
    samples = read_matrix(spark, matrix)
    return publish_logistic_model(
        samples.cases_and_controls() if known_only else samples, output
    )


def publish_logistic_model(samples: FeatureMatrix, output: str) -> DataFrame:
    """Fit and save a logistic regression on a labelled matrix. The model has no terms if either class is missing."""
    spark = samples.rows.sparkSession
    cohort = Cohort.of(samples)
    model = None
    if cohort.can_fit:
        fit_spec = FitSpec(cohort.all_columns)
        model = logistic.fit_logistic(
            cohort, {fit_spec: FoldMoments(cohort).training_scaling(fit_spec)}
        )[fit_spec]
        status = "converged" if model.converged else "stopped without converging"
        log.info("Logistic regression %s after %d iterations", status, model.iterations)
    terms = logistic.model_to_terms(spark, model, cohort.features)
    return publish_table(terms.coalesce(1), f"{output}/{layout.LOGISTIC_MODEL}")


def score_unlabelled(
    spark: SparkSession, matrix: str, model: str, output: str
) -> DataFrame:
    """Publish a saved model's predictions for samples that are neither case nor control.

    Scores are null for samples with a missing feature, and for all samples if the model could not be trained.
    """
    samples = read_matrix(spark, matrix)
    scores = apply_logistic_model(
        samples.with_rows(samples.rows.filter(comparison_class().isNull())), model
    )
    return publish_table(scores, f"{output}/{layout.SCORES}")


def apply_logistic_model(samples: FeatureMatrix, model: str) -> DataFrame:
    """Score a feature matrix with a saved model, replacing `values` with `probability` and `predicted_status`."""
    terms = samples.rows.sparkSession.read.schema(logistic.TERM_SCHEMA).parquet(model)
    loaded_model = logistic.model_from_terms(terms, samples.features)
    probability = logistic.predict_case_probability(
        [loaded_model] if loaded_model else [], lit(0)
    )
    predicted_status = when(col("probability") > 0.5, CASE).when(
        col("probability") <= 0.5, CONTROL
    )
    scored_df = samples.rows.withColumn("probability", when(is_complete(), probability))
    return scored_df.withColumn("predicted_status", predicted_status).drop("values")
