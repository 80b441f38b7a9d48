"""Permutation tests of the difference between class means, for all features in one pass."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fraglens.features import FeatureMatrix
from fraglens.models.cohort import SEED, SampleBlock, Cohort
from fraglens.models.scaling import FoldMoments, Scaling
from fraglens.workspace import create_literal_df

N_PERMUTATIONS = 1_000
# Standardized mean differences within this tolerance count as ties.
TIE_TOLERANCE = 1e-12

_RESULT_SCHEMA = "feature string, abs_difference double, n_permutations int, n_extreme int, p_value double"


def run_permutation_tests(
    matrix: FeatureMatrix, n_permutations: int = N_PERMUTATIONS, seed: int = SEED
) -> DataFrame:
    """Test each feature's difference in class means against random label permutations that preserve class sizes.

    Labels are never shuffled across the cluster. Each permutation first draws a case count per partition
    from the multivariate hypergeometric distribution, and each partition then labels that many of its own
    samples as cases. This is exactly equivalent to a uniform random permutation.
    """
    spark = matrix.rows.sparkSession
    cohort = Cohort.of(matrix.cases_and_controls())
    if not cohort.can_fit:
        return create_literal_df(spark, [], _RESULT_SCHEMA)

    partition_sizes = dict(
        sorted(cohort.rows.groupBy(spark_partition_id()).count().collect())
    )
    rng = np.random.default_rng(seed)
    draws = rng.multivariate_hypergeometric(
        list(partition_sizes.values()), cohort.n_cases, n_permutations
    )
    case_quotas = dict(zip(partition_sizes, draws.T, strict=True))
    scaling = FoldMoments(cohort).cohort_scaling(cohort.all_columns)
    sums = cohort.add_up(
        partial(
            _compute_case_sums,
            scaling,
            partition_sizes,
            case_quotas,
            n_permutations,
            seed,
        )
    )

    totals, case_sums = np.split(sums.reshape(-1, len(cohort.features)), [1])
    differences = np.abs(
        case_sums / cohort.n_cases
        - (totals - case_sums) / (cohort.n_samples - cohort.n_cases)
    )
    observed = differences[0]
    n_extreme = (differences[1:] >= observed - TIE_TOLERANCE).sum(axis=0).tolist()
    rows = [
        (feature, difference, n_permutations, count, (count + 1) / (n_permutations + 1))
        for feature, difference, count in zip(
            cohort.features, observed * scaling.scale, n_extreme, strict=True
        )
    ]
    return create_literal_df(spark, rows, _RESULT_SCHEMA)


def _compute_case_sums(
    scaling: Scaling,
    sizes: dict[int, int],
    quotas: dict[int, np.ndarray],
    n_permutations: int,
    seed: int,
    blocks: Iterator[SampleBlock],
) -> np.ndarray:
    """Sum a partition's standardized values over all samples, the observed cases and each permutation's cases."""
    partition_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([seed, 1 + partition_id])
    remaining_samples = sizes.get(partition_id)
    remaining_cases = quotas.get(partition_id)
    sums = np.zeros((2 + n_permutations, len(scaling.columns)))
    for block in blocks:
        block_size = len(block.labels)
        remaining_samples -= block_size
        n_cases = rng.hypergeometric(block_size, remaining_samples, remaining_cases)
        remaining_cases = remaining_cases - n_cases
        permuted_labels = rng.permuted(np.arange(block_size) < n_cases[:, None], axis=1)
        sums += np.vstack(
            [np.ones(block_size), block.labels, permuted_labels]
        ) @ scaling.apply(block.values)
    return sums.ravel()
