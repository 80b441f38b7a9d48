import math
from itertools import combinations

import numpy as np
import pytest

from fraglens.functions.student_t import two_sided_p_value
from fraglens.models import cohort
from fraglens.models.permutation import run_permutation_tests
from fraglens.operators import comparison, significance
from fraglens.workspace import create_literal_df
from tests.support import assert_same_rows, matrix, collect_sorted_rows


def test_p_values_match_closed_forms_and_critical_values(spark):
    t_values = [0.0, 1e-6, 0.3, 1.0, 1.8, 7.0, 300.0]
    reference_rows = [
        *((t, 1, 2 / math.pi * math.atan2(1, t)) for t in t_values),
        *((-t, 2, 1 - t / math.sqrt(2 + t * t)) for t in t_values),
        *((t, 10**9, math.erfc(t / math.sqrt(2))) for t in t_values),
        (2.085963447, 20, 0.05),
        (2.831359558, 21, 0.01),
        (3.390491311, 100, 0.001),
    ]
    tests_df = create_literal_df(
        spark, reference_rows, "t double, df bigint, expected double"
    )
    for t, dof, expected, actual in collect_sorted_rows(
        tests_df.withColumn("p", two_sided_p_value("t", "df"))
    ):
        assert actual == pytest.approx(expected, rel=1e-5, abs=0), (t, dof)
    assert collect_sorted_rows(
        spark.range(1).select(two_sided_p_value("double(NULL)", "id"))
    ) == [(None,)]


@pytest.mark.parametrize("limit", [0, 1_000])
def test_adjusted_p_values_with_single_task_or_distributed_ranking(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(significance, "MAX_TESTS_RANKED_IN_ONE_TASK", limit)
    p_values = [
        *(np.random.default_rng(0).random(200) ** 4).round(4).tolist(),
        0.0,
        1e-200,
        1.0,
        1.0,
    ]
    m = len(p_values)

    def compute_q_value(p: float) -> float:
        return min(
            cutoff * m / sum(other <= cutoff for other in p_values)
            for cutoff in p_values
            if cutoff >= p
        )

    tests_df = create_literal_df(
        spark, enumerate([*p_values, None]), "test_no int, p_value double"
    )
    expected = [
        (test_no, p, min(p * m, 1.0), compute_q_value(p))
        for test_no, p in enumerate(p_values)
    ]
    assert_same_rows(
        significance.adjust_p_values(tests_df), [*expected, (m, None, None, None)]
    )


def test_t_test_requires_both_classes_and_nonzero_variance(spark):
    values = [[0.1, 1, math.nan, 1], [0.1, 1, math.inf, 3], [0.1, 2, 5, 8]]
    tests_df = significance.run_feature_t_tests(
        matrix(spark, values, ["als", "als", "ctrl"])
    )
    assert_same_rows(
        tests_df.select("feature", "n_als", "t_stat"),
        [
            ("f0", 2, None),
            ("f1", 2, None),
            ("f2", 0, None),
            ("f3", 2, 6 / math.sqrt(3)),
        ],
    )


def test_histogram_bins_span_per_class_range(spark):
    values = np.column_stack(
        [np.random.default_rng(0).normal(size=90), np.full(90, 7.0)]
    )
    values[0, 0], statuses = math.nan, ["als", "ctrl", "unknown"] * 30
    expected = []
    for rank, column in enumerate((1, 0), start=1):
        for start, class_name in enumerate(("als", "ctrl")):
            class_values = values[start::3, column][
                np.isfinite(values[start::3, column])
            ]
            counts, edges = (array.tolist() for array in np.histogram(class_values, 15))
            bins = [(i, rank, edges[i], edges[i + 1], counts[i]) for i in range(15)]
            expected += [
                (f"f{column}", class_name, *bin_fields, class_values.mean())
                for bin_fields in bins
            ]
    assert_same_rows(
        comparison.compute_class_histograms(
            matrix(spark, values, statuses), ["f1", "f0"]
        ),
        expected,
    )


def test_permutation_p_values_agree_with_exact_test(spark, configure, monkeypatch):
    monkeypatch.setattr(cohort, "MIN_PARTITIONS", 7)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    is_case = np.arange(12) < 5
    noise = np.random.default_rng(3).normal(size=(12, 3))
    values = np.column_stack(
        [
            noise + np.outer(is_case, [0, 1, 5]),
            np.full(12, 0.1),
            np.arange(12) % 2 * 0.1 + 1e3,
        ]
    )
    excluded_rows = [[math.nan] * 5, [9.0] * 5]
    samples = matrix(
        spark,
        [*values, *excluded_rows],
        [*np.where(is_case, "als", "ctrl"), "als", None],
    )

    def compute_abs_mean_diff(case_mask: np.ndarray) -> np.ndarray:
        return np.abs(values[case_mask].mean(axis=0) - values[~case_mask].mean(axis=0))

    null_distribution = np.array(
        [
            compute_abs_mean_diff(np.isin(range(12), cases))
            for cases in combinations(range(12), 5)
        ]
    )
    exact_p = (null_distribution >= compute_abs_mean_diff(is_case) - 1e-9).mean(axis=0)
    results = collect_sorted_rows(run_permutation_tests(samples, n_permutations=20_000))
    _, observed, _, n_extreme, p_values = map(np.array, zip(*results, strict=True))
    assert observed == pytest.approx(compute_abs_mean_diff(is_case))
    assert p_values == pytest.approx((n_extreme + 1) / 20_001)
    assert (
        np.abs(p_values - exact_p)
        <= 4 * np.sqrt(exact_p * (1 - exact_p) / 20_000) + 1e-4
    ).all()
    assert (
        collect_sorted_rows(
            run_permutation_tests(
                samples.with_rows(samples.rows.repartition(3)), 20_000
            )
        )
        == results
    )


def test_permutation_test_requires_both_classes(spark):
    assert (
        run_permutation_tests(matrix(spark, [[1], [2]], ["als", "other"])).count() == 0
    )
