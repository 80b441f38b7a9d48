"""L2-regularized logistic regression, fitted by Newton's method over distributed samples.

The objective is the summed logistic loss plus half the squared weights; the intercept is not penalized. Count
features are nearly collinear, so gradient methods need hundreds of passes over the data. With a few dozen
features the Hessian is small, so Newton's method is cheap: it needs about ten passes, shared by many models.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, exp, get

from fraglens.functions.scalars import array_literal
from fraglens.models.cohort import SampleBlock, Cohort, FitSpec
from fraglens.models.scaling import Scaling
from fraglens.workspace import create_literal_df

MAX_ITERATIONS = 1_000
# A fit converges when a step's predicted decrease in the objective is below this, regardless of feature scale.
TOLERANCE = 1e-9
INTERCEPT = "intercept"
TERM_SCHEMA = "term_no int, term string, mean double, scale double, weight double, iterations int, converged boolean"

log = logging.getLogger(__name__)


class LogisticModel(NamedTuple):
    """A fitted model. `weights` apply to standardized features and begin with the intercept."""

    scaling: Scaling
    weights: np.ndarray
    iterations: int
    converged: bool


class NewtonSolver:
    """Optimizer state for one fit. `advance` takes a step given the aggregated loss terms at the current `weights`."""

    def __init__(self, n_features: int):
        self.weights = np.zeros(n_features + 1)
        self.iterations = 0
        self.converged = False
        self._penalty = np.r_[0.0, np.ones(n_features)]
        self._objective = np.inf
        self._step = np.zeros(n_features + 1)

    @property
    def finished(self) -> bool:
        return self.converged or self.iterations >= MAX_ITERATIONS

    def advance(self, terms: np.ndarray) -> None:
        n_weights = len(self.weights)
        loss = terms[0]
        gradient = terms[1 : n_weights + 1]
        hessian = terms[n_weights + 1 :].reshape(n_weights, n_weights)
        objective = loss + self._penalty @ self.weights**2 / 2
        self.iterations += 1
        if objective > self._objective * (1 + 1e-12):
            # The last step increased the objective, so backtrack by half.
            self._step = self._step / 2
            self.weights = self.weights - self._step
            return
        self._objective = objective
        penalized_gradient = gradient + self._penalty * self.weights
        self._step = -np.linalg.solve(
            hessian + np.diag(self._penalty), penalized_gradient
        )
        self.weights = self.weights + self._step
        self.converged = bool(-penalized_gradient @ self._step / 2 < TOLERANCE)


def build_design_matrix(scaling: Scaling, values: np.ndarray) -> np.ndarray:
    """Standardize the features and prepend an intercept column of ones."""
    return np.column_stack([np.ones(len(values)), scaling.apply(values)])


def probabilities(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(design @ weights / 2)


def compute_loss_terms(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, gradient and Hessian as one flat vector that can be summed across batches."""
    margin = design @ weights
    probability = probabilities(design, weights)
    weighted_design = design * np.sqrt(probability * (1 - probability))[:, None]
    loss = np.logaddexp(0, np.where(labels == 1, -margin, margin)).sum()
    return np.concatenate(
        [
            [loss],
            (probability - labels) @ design,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


def fit_local_weights(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the weights on in-memory samples."""
    solver = NewtonSolver(design.shape[1] - 1)
    while not solver.finished:
        solver.advance(compute_loss_terms(design, labels, solver.weights))
    return solver.weights


def fit_logistic(
    cohort: Cohort, scalings: dict[FitSpec, Scaling]
) -> dict[FitSpec, LogisticModel]:
    """Train all fits together, with one pass per iteration. Only aggregated loss terms are collected."""
    solvers = {fit: NewtonSolver(len(fit.columns)) for fit in scalings}
    while active := [
        (fit, scalings[fit], solver.weights)
        for fit, solver in solvers.items()
        if not solver.finished
    ]:
        terms = cohort.add_up(partial(_sum_partition_loss_terms, active))
        end_offsets = np.cumsum(
            [_count_loss_terms(weights) for _, _, weights in active]
        )
        for (fit, _, _), fit_terms in zip(
            active, np.split(terms, end_offsets[:-1]), strict=True
        ):
            solvers[fit].advance(fit_terms)
    for fit, solver in solvers.items():
        if not solver.converged:
            log.warning(
                "Logistic regression %s stopped after %d iterations without converging",
                fit,
                solver.iterations,
            )
    return {
        fit: LogisticModel(
            scalings[fit], solver.weights, solver.iterations, solver.converged
        )
        for fit, solver in solvers.items()
    }


def _count_loss_terms(weights: np.ndarray) -> int:
    return 1 + len(weights) + len(weights) ** 2


def _sum_partition_loss_terms(
    active: list[tuple[FitSpec, Scaling, np.ndarray]], blocks: Iterator[SampleBlock]
) -> np.ndarray:
    totals = [np.zeros(_count_loss_terms(weights)) for _, _, weights in active]
    for block in blocks:
        for total, (fit, scaling, weights) in zip(totals, active, strict=True):
            train_mask = ~block.held_out(fit)
            total += compute_loss_terms(
                build_design_matrix(scaling, block.values[train_mask]),
                block.labels[train_mask],
                weights,
            )
    return np.concatenate(totals)


def predict_case_probability(
    models: Sequence[LogisticModel], model_no: Column
) -> Column:
    """Compute the case probability for a row's `values` in the JVM, using the model at 0-based index `model_no`."""
    model_params = [
        {
            "intercept": model.weights[0],
            "terms": [
                {"column": column, "mean": mean, "slope": weight / scale}
                for column, mean, scale, weight in zip(
                    *model.scaling, model.weights[1:], strict=True
                )
            ],
        }
        for model in models
    ]
    model_type = "struct<intercept: double, terms: array<struct<column: int, mean: double, slope: double>>>"
    model = get(array_literal(model_params, model_type), model_no)
    margin = aggregate(
        model["terms"],
        model["intercept"],
        lambda acc, term: acc
        + (get("values", term["column"]) - term["mean"]) * term["slope"],
    )
    return 1 / (1 + exp(-margin))


def model_to_terms(
    spark: SparkSession, model: LogisticModel | None, features: Sequence[str]
) -> DataFrame:
    """Serialize a model as rows: the intercept, then each feature in order with its scaling. None yields no rows."""
    rows = []
    if model:
        scaling = model.scaling
        names = [INTERCEPT, *(features[column] for column in scaling.columns)]
        terms = zip(
            names,
            [0.0, *scaling.mean],
            [1.0, *scaling.scale],
            model.weights,
            strict=True,
        )
        rows = [
            (term_no, *term, model.iterations, model.converged)
            for term_no, term in enumerate(terms)
        ]
    return create_literal_df(spark, rows, TERM_SCHEMA)


def model_from_terms(terms: DataFrame, features: Sequence[str]) -> LogisticModel | None:
    """Deserialize a model, matching its terms to the matrix's `features` by name."""
    rows = sorted(terms.collect(), key=lambda row: row.term_no)
    if not rows:
        return None
    if missing_features := [row.term for row in rows[1:] if row.term not in features]:
        raise ValueError(
            f"The model needs features that the matrix lacks: {', '.join(missing_features)}"
        )
    scaling = Scaling(
        tuple(features.index(row.term) for row in rows[1:]),
        np.array([row.mean for row in rows[1:]]),
        np.array([row.scale for row in rows[1:]]),
    )
    return LogisticModel(
        scaling,
        np.array([row.weight for row in rows]),
        rows[0].iterations,
        rows[0].converged,
    )
