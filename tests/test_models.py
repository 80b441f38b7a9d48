"""Test folds and classifiers against their definitions and against Spark ML as an independent implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import desc

from fraglens.models import cohort as cohorts
from fraglens.models import forest, logistic, task_forest, validation
from fraglens.models.cohort import (
    Cohort,
    FitSpec,
    get_labelled_samples,
    assign_stratified_folds,
)
from fraglens.models.scaling import FoldMoments
from fraglens.models.site_validation import validate_across_sites
from fraglens.workspace import create_literal_df
from tests.exact_forest import run_exact_forest
from tests.support import (
    assert_same_rows,
    matrix,
    reference_logistic_probabilities,
    make_synthetic_cohort,
    collect_sorted_rows,
)

SIGNAL, STATUSES = make_synthetic_cohort(603, shifts=[0, 2, 0, 1])
# Append a constant column and a duplicate of the most informative synthetic feature.
VALUES = np.column_stack([SIGNAL, np.full(len(SIGNAL), 0.1), SIGNAL[:, 1]])
LABELS = (np.array(STATUSES) == "als").astype(int)


@pytest.fixture(scope="module")
def samples(spark):
    non_finite_rows = [[math.nan, 1, 1, 1, 1, 1], [1, 1, 1, 1, 1, -math.inf]]
    statuses = [
        None if status == "ctrl" and i % 9 == 0 else status
        for i, status in enumerate(STATUSES)
    ]
    return matrix(spark, [*VALUES, *non_finite_rows], [*statuses, "als", "ctrl"])


@pytest.fixture(scope="module")
def cohort(samples):
    return Cohort.of(samples, n_replicates=1)


def test_folds_are_balanced_shuffled_and_independent_of_row_order(samples):
    labelled_df = get_labelled_samples(samples)
    folds = collect_sorted_rows(assign_stratified_folds(labelled_df, 3))
    assert len(folds) == 3 * len(VALUES)
    assert (
        collect_sorted_rows(
            assign_stratified_folds(
                labelled_df.orderBy(desc("sample_id")).repartition(5), 3
            )
        )
        == folds
    )
    replicates = [
        [row[2:] for row in folds if row[1] == replicate_no]
        for replicate_no in range(3)
    ]
    for replicate_no, rows in enumerate(replicates):
        assert {seed for seed, _, _ in rows} == {42 + replicate_no}
        for labels in ({0}, {1}, {0, 1}):
            fold_sizes = Counter(
                fold_no for _, label, fold_no in rows if label in labels
            )
            assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
            assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    agreement = np.mean(
        [first[2] == second[2] for first, second in zip(*replicates[:2], strict=True)]
    )
    assert 0.14 < agreement < 0.26


@pytest.mark.parametrize("max_collected", [0, 16])
def test_logistic_weights_match_spark_ml(spark, cohort, monkeypatch, max_collected):
    monkeypatch.setattr(cohorts, "MAX_COLLECTED_SUMS", max_collected)
    spec = FitSpec(cohort.all_columns)
    model = logistic.fit_logistic(
        cohort, {spec: FoldMoments(cohort).training_scaling(spec)}
    )[spec]

    standardized = np.where(
        np.ptp(VALUES, axis=0) > 0,
        (VALUES - VALUES.mean(axis=0)) / VALUES.std(axis=0).clip(1e-30),
        0,
    )
    train_rows = zip(LABELS.tolist(), map(Vectors.dense, standardized), strict=True)
    train_df = spark.createDataFrame(train_rows, ["label", "features"]).coalesce(1)
    reference_model = LogisticRegression(
        regParam=1 / len(LABELS), standardization=False, tol=1e-12
    ).fit(train_df)
    assert model.converged and model.iterations < 15
    assert model.weights == pytest.approx(
        [reference_model.intercept, *reference_model.coefficients], abs=1e-4
    )
    assert model.weights[5] == 0
    assert model.weights[2] == pytest.approx(model.weights[6])


def test_newton_steps_converge_on_separable_classes_with_outliers():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(5_000), rng.standard_cauchy((5_000, 3))])
    labels = (design[:, 1] > 30).astype(int)
    weights = logistic.fit_local_weights(design, labels)
    gradient = (logistic.probabilities(design, weights) - labels) @ design + np.r_[
        0, weights[1:]
    ]
    assert np.abs(gradient).max() < 1e-5


def test_logistic_fit_reports_non_convergence_at_max_iterations(
    cohort, monkeypatch, caplog
):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    spec = FitSpec((1,))
    model = logistic.fit_logistic(
        cohort, {spec: FoldMoments(cohort).training_scaling(spec)}
    )[spec]
    assert (model.iterations, model.converged) == (2, False)
    assert "without converging" in caplog.text


def test_importances_rank_informative_features_first_and_are_deterministic(
    samples, cohort
):
    ranking = forest.rank_features(cohort)
    names = [name for name, _ in ranking]
    assert set(names[:2]) == {"f1", "f5"} and names[2] == "f3"
    assert ranking[-1] == ("f4", 0.0)
    assert sum(importance for _, importance in ranking) == pytest.approx(1)
    assert (
        forest.rank_features(Cohort.of(samples.with_rows(samples.rows.repartition(7))))
        == ranking
    )


@pytest.fixture(scope="module")
def held_out(cohort):
    predictions = (
        validation.out_of_fold_predictions(cohort).toPandas().sort_values("sample_id")
    )
    return dict(tuple(predictions.groupby("model_name")))


def test_out_of_fold_logistic_probabilities_use_only_training_folds(held_out):
    rows = held_out["LR"]
    assert rows.true_label.tolist() == LABELS.tolist()
    for fold_no in range(5):
        test_mask = (rows.fold_no == fold_no).to_numpy()
        expected = reference_logistic_probabilities(
            VALUES[~test_mask], LABELS[~test_mask], VALUES[test_mask]
        )
        assert rows.probability[test_mask].to_numpy() == pytest.approx(
            expected, abs=1e-6
        )


def test_out_of_fold_forest_accuracy_is_near_bayes_optimal(held_out):
    rows = held_out["RF"]
    bayes_accuracy = 1 - math.erfc(math.hypot(2, 1) / 2 / math.sqrt(2)) / 2
    assert rows.fold_no.tolist() == held_out["LR"].fold_no.tolist()
    assert (rows.predicted_label == (rows.probability > 0.5)).all()
    assert (rows.predicted_label == rows.true_label).mean() == pytest.approx(
        bayes_accuracy, abs=0.04
    )


def test_confusion_matrix_counts_out_of_fold_forest_predictions(cohort, held_out):
    counts = Counter(
        zip(
            held_out["RF"].true_label.tolist(),
            held_out["RF"].predicted_label.tolist(),
            strict=True,
        )
    )
    accuracy = (counts[0, 0] + counts[1, 1]) / len(LABELS)
    expected = [
        (label, predicted, n, counts[label, 0] + counts[label, 1], accuracy)
        for (label, predicted), n in counts.items()
    ]
    assert_same_rows(validation.forest_confusion_matrix(cohort), expected)


def mean_fold_f1(confusion_counts: np.ndarray) -> float:
    tp, fp, fn, _ = confusion_counts.T
    return np.mean(2 * tp / (2 * tp + fp + fn))


def confusion_counts_by_fold(folds: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.bincount((3 - LABELS - 2 * predicted)[folds == fold_no], minlength=4)
            for fold_no in range(5)
        ]
    )


def test_importances_match_exact_split_forest(cohort):
    actual = [importance for _, importance in sorted(forest.rank_features(cohort))]
    expected = run_exact_forest(VALUES, LABELS, VALUES[:0]).importances
    # Importance is split randomly between duplicate features, so compare their sum.
    assert actual[1] + actual[5] == pytest.approx(expected[1] + expected[5], abs=0.05)
    assert [actual[0], *actual[2:5]] == pytest.approx(
        [expected[0], *expected[2:5]], abs=0.05
    )


def test_subsampling_preserves_minority_class(spark):
    imbalanced_cohort = Cohort.of(
        matrix(spark, VALUES, ["als"] * 8 + ["ctrl"] * (len(VALUES) - 8)),
        n_replicates=1,
    )
    assert np.bincount(imbalanced_cohort.draw(100).labels).tolist() == [92, 8]


def task_forest_probabilities(
    values: np.ndarray, labels: np.ndarray, n_train: int, seed: int = 1
) -> np.ndarray:
    bins = task_forest.bin_features(
        values, task_forest.compute_bin_edges(values[:n_train])
    )
    return task_forest.train_forest(
        bins[:, :n_train], labels[:n_train], seed
    ).probabilities(bins[:, n_train:])


def test_task_forest_learns_feature_interaction_and_is_deterministic_per_seed():
    values = np.random.default_rng(0).uniform(-1, 1, (3_000, 4))
    labels = ((np.abs(values[:, 0]) < 0.7) & (np.abs(values[:, 1]) < 0.7)).astype(int)
    probabilities = task_forest_probabilities(values, labels, 2_000)
    assert ((probabilities > 0.5) == labels[2_000:]).mean() > 0.95
    assert (probabilities == task_forest_probabilities(values, labels, 2_000)).all()
    assert (
        probabilities != task_forest_probabilities(values, labels, 2_000, seed=2)
    ).any()


def test_task_forest_predicts_class_prior_for_constant_features():
    labels = (np.arange(410) % 4 == 0).astype(int)
    assert task_forest_probabilities(np.ones((410, 2)), labels, 400) == pytest.approx(
        [0.25] * 10, abs=0.01
    )


def test_task_forest_split_minimizes_gini_impurity():
    def weighted_gini(*children: np.ndarray) -> float:
        return sum(
            2 * child[0] * child[1] / child.sum() for child in children if child.sum()
        )

    counts = np.random.default_rng(0).multinomial(
        25, [1 / forest.MAX_BINS] * forest.MAX_BINS, size=(3, 2, 20)
    )
    best_features, thresholds = task_forest._find_best_splits(
        counts.reshape(3, -1).astype(np.float32)
    )
    for node, (best_feature, threshold) in enumerate(
        zip(best_features, thresholds, strict=True)
    ):
        impurities = {
            (feature, split_bin): weighted_gini(
                hist[:, : split_bin + 1].sum(axis=1),
                hist[:, split_bin + 1 :].sum(axis=1),
            )
            for feature, hist in enumerate(counts[:, :, node])
            for split_bin in range(forest.MAX_BINS)
        }
        assert impurities[best_feature, threshold] == pytest.approx(
            min(impurities.values())
        )


def test_leave_one_site_out_metrics_match_reference(spark):
    sites = np.array(["north", "île", "North", "", None] * 200)[: len(LABELS)]
    site_rows = [(f"s{i:04d}", site) for i, site in enumerate(sites)]
    sites_df = create_literal_df(spark, site_rows, "sample_id string, site string")
    expected = []
    for site in ("north", "île", "North", ""):
        test_mask = sites == site
        train_mask = np.array([other not in (site, None) for other in sites])
        probabilities = reference_logistic_probabilities(
            VALUES[train_mask], LABELS[train_mask], VALUES[test_mask]
        )
        test_labels = LABELS[test_mask]
        predicted = probabilities > 0.5
        f1 = 2 * test_labels[predicted].sum() / (test_labels.sum() + predicted.sum())
        accuracy = (predicted == test_labels).mean()
        expected.append(
            (
                site,
                train_mask.sum(),
                test_mask.sum(),
                test_labels.sum(),
                probabilities.mean(),
                accuracy,
                f1,
            )
        )
    assert_same_rows(
        validate_across_sites(matrix(spark, VALUES, STATUSES), sites_df), expected
    )


def test_leave_one_site_out_skips_site_containing_all_cases(spark):
    sites_df = create_literal_df(
        spark,
        [("s0000", "a"), ("s0001", "a"), ("s0002", "b")],
        "sample_id string, site string",
    )
    result_df = validate_across_sites(
        matrix(spark, [[1], [2], [3]], ["als", "ctrl", "ctrl"]), sites_df
    )
    assert collect_sorted_rows(result_df, "site", "n_train", "n_test", "f1") == [
        ("b", 2, 1, 0.0)
    ]
