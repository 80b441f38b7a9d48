"""Distributed random forest training with Spark ML."""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraglens.functions.display import legend_category
from fraglens.functions.scalars import double_array
from fraglens.models.cohort import SEED, Cohort, FitSpec
from fraglens.workspace import create_literal_df, materialize

N_TREES = 100
MAX_DEPTH = 5
MAX_BINS = 32
N_CHARTED_FEATURES = 20


class _LazyForestModel(RandomForestClassificationModel):
    """A forest that loads `trees` lazily. PySpark otherwise wraps every tree up front, costing thousands of JVM calls."""

    @property
    def trees(self) -> list:
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def features_per_split(n_features: int) -> int:
    return math.isqrt(n_features)


def _prepare_examples(cohort: Cohort, fit: FitSpec) -> DataFrame:
    return cohort.rows.select(
        "sample_id",
        col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        col("folds")[fit.replicate_no].alias("fold_no"),
        array_to_vector(
            double_array(f"values[{column}]" for column in fit.columns)
        ).alias("features"),
    )


def fit_forest(cohort: Cohort, fit: FitSpec) -> RandomForestClassificationModel:
    """Train a random forest on all samples outside the held-out fold, using the replicate's seed."""
    classifier = _LazyForestClassifier(
        numTrees=N_TREES,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        impurity="gini",
        featureSubsetStrategy=str(features_per_split(len(fit.columns))),
        seed=SEED + fit.replicate_no,
    )
    return classifier.fit(
        _prepare_examples(cohort, fit).filter(col("fold_no") != fit.fold_no)
    )


def predict_held_out(cohort: Cohort, fit: FitSpec) -> DataFrame:
    """Return `sample_id`, `label` and `probability` for the fold that `fit` holds out.

    The result is materialized so that a query plan spanning many folds doesn't serialize every forest into each task.
    """
    held_out_df = _prepare_examples(cohort, fit).filter(col("fold_no") == fit.fold_no)
    scored_df = (
        fit_forest(cohort, fit)
        .setRawPredictionCol("")
        .setPredictionCol("")
        .transform(held_out_df)
    )
    probability = vector_to_array(col("probability"))[1]
    return materialize(
        scored_df.select("sample_id", "label", probability.alias("probability"))
    )


def rank_features(cohort: Cohort) -> list[tuple[str, float]]:
    """Rank features by descending importance (mean decrease in impurity) in a forest trained on the full cohort."""
    if not cohort.can_fit:
        return []
    importances = (
        fit_forest(cohort, FitSpec(cohort.all_columns))
        .featureImportances.toArray()
        .tolist()
    )
    return sorted(
        zip(cohort.features, importances, strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )


def build_importance_table(
    spark: SparkSession, ranking: list[tuple[str, float]]
) -> DataFrame:
    """Convert `rank_features` output to a DataFrame with one row per feature, in a single partition to preserve order."""
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranking, start=1)
    ]
    importance_df = create_literal_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )
    return importance_df.coalesce(1).select(
        "feature",
        legend_category(col("feature")).alias("family"),
        "importance",
        "importance_rank",
        (col("importance_rank") <= N_CHARTED_FEATURES).alias("in_top20"),
    )
