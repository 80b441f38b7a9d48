"""Feature standardization for the whole cohort or for any cross-validation training set."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, posexplode, var_pop

from fraglens.models.cohort import Cohort, FitSpec


class Scaling(NamedTuple):
    """Mean and population standard deviation of the matrix `columns`. Constant columns have scale 1 and map to 0."""

    columns: tuple[int, ...]
    mean: np.ndarray
    scale: np.ndarray

    def apply(self, values: np.ndarray) -> np.ndarray:
        return (values[:, self.columns] - self.mean) / self.scale


class FoldMoments:
    """Moments per fold and feature, aggregated in one pass so that scalings can be derived without a rescan."""

    def __init__(self, cohort: Cohort, n_replicates: int = 1):
        group_keys = ["replicate_no", "fold_no", "column"]
        folds = posexplode(F.slice("folds", 1, n_replicates)).alias(
            "replicate_no", "fold_no"
        )
        table = (
            cohort.rows.select(folds, "values")
            .select(
                "replicate_no", "fold_no", posexplode("values").alias("column", "value")
            )
            .groupBy(*group_keys)
            .agg(
                count("*").alias("n"),
                avg("value").alias("mean"),
                var_pop("value").alias("variance"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            )
            .toArrow()
            .sort_by([(key, "ascending") for key in group_keys])
        )
        self._grids = {
            name: table[name].to_numpy().reshape(-1, len(cohort.features))
            for name in table.column_names
        }

    def training_scaling(self, fit: FitSpec) -> Scaling:
        """Compute the scaling from the training samples of `fit`."""
        stats = self._grids
        train_mask = (stats["replicate_no"][:, 0] == fit.replicate_no) & (
            stats["fold_no"][:, 0] != fit.fold_no
        )
        counts, means, variances, minima, maxima = (
            stats[name][train_mask][:, fit.columns]
            for name in ("n", "mean", "variance", "least", "greatest")
        )
        mean = np.average(means, axis=0, weights=counts)
        stddev = np.sqrt(
            np.average(variances + (means - mean) ** 2, axis=0, weights=counts)
        )
        non_constant = minima.min(axis=0) < maxima.max(axis=0)
        return Scaling(
            fit.columns,
            np.where(non_constant, mean, minima.min(axis=0)),
            np.where(non_constant, stddev, 1.0),
        )

    def cohort_scaling(self, columns: tuple[int, ...]) -> Scaling:
        """Compute the scaling from all samples."""
        return self.training_scaling(FitSpec(columns))
