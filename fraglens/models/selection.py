"""Feature set selection by repeated cross-validation, and evaluation of the selected set.

These functions forward their `options` to `cross_validate`.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from fraglens.models.cohort import Cohort
from fraglens.models.grid import cross_validate
from fraglens.operators import scoring
from fraglens.workspace import create_literal_df

# Single-study results use this ID so that their schema matches results rebuilt from a multi-study log.
STUDY_ID = 1

log = logging.getLogger(__name__)


def _compute_fold_confusion_counts(
    cohort: Cohort, feature_lists: DataFrame, **options: int
) -> DataFrame:
    """Cross-validate every non-empty combination. Identical feature lists share fits, and therefore scores."""
    if not cohort.can_cross_validate:
        log.warning(
            "Too few cases or controls to validate: %d cases of %d samples",
            cohort.n_cases,
            cohort.n_samples,
        )
    # Safe to collect: the grid is study configuration, with one row per candidate combination.
    grid_rows = sorted(
        feature_lists.filter(size("features") > 0)
        .select("combination_id", "features")
        .collect()
    )
    cohort = cohort.select(
        sorted({feature for row in grid_rows for feature in row.features})
        or cohort.features
    )
    feature_sets = [
        tuple(map(cohort.features.index, row.features)) for row in grid_rows
    ]
    id_mapping = [
        (set_no, STUDY_ID, row.combination_id) for set_no, row in enumerate(grid_rows)
    ]
    return cross_validate(cohort, feature_sets, **options).join(
        create_literal_df(
            cohort.rows.sparkSession,
            id_mapping,
            "set_no int, study_id bigint, combination_id bigint",
        ),
        "set_no",
    )


def rank_feature_sets(
    cohort: Cohort, feature_lists: DataFrame, **options: int
) -> DataFrame:
    """Rank the combinations in `feature_lists` by the mean fold F1 of both classifiers."""
    return scoring.build_leaderboard(
        _compute_fold_confusion_counts(cohort, feature_lists, **options), feature_lists
    )


def evaluate_feature_sets(
    cohort: Cohort, feature_lists: DataFrame, **options: int
) -> DataFrame:
    """Return both classifiers' pooled metrics for each combination, along with the cohort's class counts."""
    metrics = scoring.compute_classifier_metrics(
        _compute_fold_confusion_counts(cohort, feature_lists, **options)
    )
    return metrics.join(feature_lists, "combination_id").select(
        "study_id",
        "classifier",
        "combination",
        size("features").alias("n_features"),
        lit(cohort.n_samples).cast("bigint").alias("n_samples"),
        lit(cohort.n_cases).cast("bigint").alias("n_als"),
        *scoring.METRIC_COLUMNS,
        "n_replicates",
    )
