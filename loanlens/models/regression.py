"""Ridge regressions fitted on the full training set and applied as native column expressions.

The solver is Newton's method with a backtracking line search: the step is halved while it would
increase the loss, so it converges on any data. Each iteration aggregates the examples into a small
matrix, and few iterations are needed. A fitted model is an expression, so scoring stays in codegen.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    isnotnull,
    lit,
    stddev_pop,
    zeroifnull,
)

from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

Family = Literal["gaussian", "binomial"]

# A small ridge penalty keeps the fit stable under collinearity or perfect separation.
_RIDGE_PENALTY = 2e-5
# A fit has converged when its next step would reduce the mean loss by less than this fraction.
_TOLERANCE = 1e-7
# Approximate sample size for a warm start, used when there are over twice this many examples.
_STARTING_ROWS = 100_000

# Fits run until they converge. Reaching this many iterations raises an error.
SAFETY_LIMIT = 500


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches the iteration limit without converging."""


def check_iteration_limit(model_name: str, iterations: int) -> None:
    if iterations >= SAFETY_LIMIT:
        raise ConvergenceError(f"{model_name} did not converge in {iterations} passes.")


def _sum_loss_terms(
    family: Family, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the loss, gradient and Hessian over one partition, flattened into a single vector."""
    sums = np.zeros(1 + len(weights) + len(weights) ** 2)
    for batch in batches:
        labels, *columns = (column.to_numpy() for column in batch.columns)
        inputs = np.stack(columns)
        margin = weights @ inputs
        if family == "binomial":
            predicted = 0.5 + 0.5 * np.tanh(margin / 2)
            losses = np.logaddexp(0, margin) - labels * margin
            variance = predicted * (1 - predicted)
        else:
            predicted = margin
            losses = (margin - labels) ** 2 / 2
            variance = 1.0
        hessian = inputs * variance @ inputs.T
        sums += np.hstack(
            [losses.sum(), inputs @ (predicted - labels), hessian.ravel()]
        )
    yield pa.record_batch({"place": np.arange(len(sums)), "term": sums})


def _minimize_loss(
    objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray
) -> np.ndarray:
    """Return the optimal weights. ``objective`` maps weights to averaged ``_sum_loss_terms``."""
    size = len(start)
    ridge = np.diag([0.0, *[_RIDGE_PENALTY] * (size - 1)])
    best_weights = start
    best_loss = math.inf
    step = np.zeros(size)
    for iteration in count():
        check_iteration_limit("A regression", iteration)
        weights = best_weights + step
        means = objective(weights)
        loss = means[0] + weights @ ridge @ weights / 2
        if not loss <= best_loss:
            step /= 2
            continue
        best_weights = weights
        best_loss = loss
        gradient = means[1 : size + 1] + ridge @ weights
        step = -np.linalg.solve(means[size + 1 :].reshape(size, size) + ridge, gradient)
        if -gradient @ step / 2 <= _TOLERANCE * loss:
            return best_weights + step


def _initialize_weights(
    examples: DataFrame, row_count: int, family: Family
) -> np.ndarray:
    """Return zeros or warm-start weights, which save iterations without changing the solution."""
    zeros = np.zeros(len(examples.columns) - 1)
    if family == "gaussian" or row_count <= 2 * _STARTING_ROWS:
        return zeros
    sample = examples.sample(_STARTING_ROWS / row_count, seed=0).toArrow()
    if len(sample.column(0).unique()) < 2:
        return zeros

    def compute_mean_terms(weights: np.ndarray) -> np.ndarray:
        (sums,) = _sum_loss_terms(family, weights, sample.to_batches())
        return sums["term"].to_numpy() / len(sample)

    try:
        return _minimize_loss(compute_mean_terms, zeros)
    except (ConvergenceError, np.linalg.LinAlgError):
        return zeros


def _fit_weights(examples: DataFrame, row_count: int, family: Family) -> np.ndarray:
    """Fit weights to ``examples``: a label, an intercept column and standardised features."""

    def compute_mean_terms(weights: np.ndarray) -> np.ndarray:
        terms = examples.mapInArrow(
            partial(_sum_loss_terms, family, weights), "place long, term double"
        )
        return (
            np.array(sorted(terms.groupBy("place").sum("term").collect()))[:, 1]
            / row_count
        )

    return _minimize_loss(
        compute_mean_terms, _initialize_weights(examples, row_count, family)
    )


def fit_prediction(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    family: Family,
    without_examples: float,
) -> Column:
    """Fit a regression on rows with a non-null ``label`` and return its prediction as a column.

    The ``binomial`` family takes a label from 0 to 1, either a binary outcome or a proportion, and
    predicts within that range. Null features are mean-imputed. If the label or all features are
    constant, the prediction is the mean label, or ``without_examples`` if no row is labelled.
    ``examples`` is read several times, so stage it if it is expensive to compute.
    """
    labelled = examples.where(isnotnull(label)).select(
        [col(name).cast("double") for name in (label, *features)]
    )
    columns = labelled.columns
    row_count, *summary = labelled.agg(
        F.count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    means, stddevs = (dict(zip(columns, values)) for values in summary)

    def has_variance(name: str) -> bool:
        return means[name] is not None and stddevs[name] > 1e-9 * abs(means[name])

    inputs = [
        zeroifnull((col(name) - means[name]) / stddevs[name])
        for name in features
        if has_variance(name)
    ]
    if not inputs or not has_variance(label):
        return lit(without_examples if means[label] is None else means[label])

    inputs = [lit(1.0), *inputs]
    aliased_inputs = [
        value.alias(f"input_{index}") for index, value in enumerate(inputs)
    ]
    weights = _fit_weights(labelled.select(label, *aliased_inputs), row_count, family)
    margin = sum(weight * value for weight, value in zip(weights.tolist(), inputs))
    return 1 / (1 + exp(-margin)) if family == "binomial" else margin
