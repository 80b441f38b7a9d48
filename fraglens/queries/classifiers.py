"""Train and validate the logistic regression and random forest classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraglens.models import forest, site_validation, validation
from fraglens.models.cohort import Cohort
from fraglens.operators.scoring import SCORE_COLUMNS
from fraglens.plans import charts, deployment, layout, modelling
from fraglens.queries import _study_folder as folder
from fraglens.sources.tables import table_path
from fraglens.workspace import new_folder


def _matrix_path(tables: str) -> str:
    return table_path(tables, "cohort_features")


def stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign complete samples to stratified folds for each of 20 replicates, and save the folds for other tools."""
    return modelling.assign_folds(
        spark, _matrix_path(tables), new_folder(spark, "folds")
    )


def feature_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Compute both models' F1 per combination over 20 five-fold cross-validation replicates, and flag the best."""
    combinations_path = table_path(tables, "feature_combinations")
    leaderboard_df = modelling.select_features(
        spark, _matrix_path(tables), new_folder(spark, "selection"), combinations_path
    )
    is_best = (col("place") == 1).alias("is_best")
    return leaderboard_df.select(
        "combination_id",
        "combination",
        "n_features",
        *SCORE_COLUMNS,
        "best_model",
        is_best,
    )


def classify_best_features(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validate both classifiers on the saved feature set and return accuracy, precision, sensitivity and F1."""
    configs_path = table_path(tables, "feature_configs")
    return modelling.classify(
        spark, _matrix_path(tables), configs_path, new_folder(spark, "classification")
    ).drop("study_id")


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all features by impurity decrease in a random forest trained on the full cohort."""
    return charts.publish_importances(
        spark, _matrix_path(tables), f"{new_folder(spark, 'charts')}/"
    )


def top_feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class histograms for the top six features by random forest importance."""
    matrix = folder.matrix(spark, tables)
    return charts.compute_top_feature_histograms(
        matrix, forest.rank_features(Cohort.of(matrix))
    )


def forest_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the random forest's out-of-fold confusion matrix and accuracy using all features."""
    return validation.forest_confusion_matrix(
        Cohort.of(folder.matrix(spark, tables), n_replicates=1)
    )


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logistic regression on the full cohort and return its intercept and standardized coefficients."""
    return modelling.train_logistic(
        spark, _matrix_path(tables), new_folder(spark, "model")
    ).select("term", "weight")


def out_of_fold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each sample's probability with both classifiers, holding out its fold when scaling and fitting."""
    return modelling.predict_out_of_fold(
        spark, _matrix_path(tables), new_folder(spark, "predictions")
    )


def score_unlabeled_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a model on known cases and controls, then load it to score all other samples."""
    output = new_folder(spark, "scoring")
    modelling.train_logistic(spark, _matrix_path(tables), output, known_only=True)
    return modelling.score_unlabelled(
        spark, _matrix_path(tables), f"{output}/{layout.LOGISTIC_MODEL}", output
    )


def score_new_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the motif vocabulary, scaler and classifier on the sequenced cohort, then score new samples."""
    model_path = new_folder(spark, "frozen-model")
    deployment.freeze_model(
        spark,
        table_path(tables, "alignments"),
        table_path(tables, "sample_sheet"),
        model_path,
    )
    return deployment.score_delivery(
        spark, model_path, table_path(tables, "sam_lines"), new_folder(spark, "scores")
    )


def external_site_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the logistic regression across collection sites with leave-one-site-out cross-validation."""
    return site_validation.validate_across_sites(
        folder.matrix(spark, tables), folder.labels(spark, tables)
    )
