"""Logistic regression on a small number of standardised features, using Newton's method.

Each iteration is one Spark aggregation that sums the loss, gradient and Hessian; only those sums
are collected to the driver. With so few features this needs fewer passes than MLlib's L-BFGS, fits
several models (such as cross-validation folds) in the same passes, and converges to machine
precision, so a rerun gives the same scores and the same ranking of patients.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, struct

from wardhouse.errors import TrainingError
from wardhouse.functions.numbers import deviation, logistic

_MAX_ITERATIONS = 200
# Relative loss tolerances: the improvement at convergence, and the increase allowed for rounding.
_CONVERGENCE_TOLERANCE = 1e-14
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation (set to 1 for a constant feature)."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        return [struct(avg(name), deviation(name)).alias(name) for name in features]

    @classmethod
    def from_aggregates(cls, row: Row, features: Sequence[str]) -> "Scaler":
        means = {name: row[name][0] for name in features}
        return cls(means, {name: row[name][1] or 1.0 for name in features})

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaler":
        return cls.from_aggregates(
            rows.agg(*cls.aggregates(features)).first(), features
        )

    def scaled(self, feature: str) -> Column:
        return (col(feature) - self.means[feature]) / self.deviations[feature]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model that scores batch and streaming DataFrames with column expressions."""

    scaler: Scaler
    weights: dict[str, float]
    intercept: float
    training_rows: int
    positive_rows: int

    def effect(self, feature: str) -> Column:
        """Return the feature's contribution to the log-odds, relative to its mean value."""
        return self.scaler.scaled(feature) * self.weights[feature]

    def log_odds(self) -> Column:
        return sum(map(self.effect, self.weights), lit(self.intercept))

    def probability(self) -> Column:
        return logistic(self.log_odds())


def fit_model(
    training_df: DataFrame, features: Sequence[str], label_column: str
) -> LogisticModel:
    """Minimise summed log loss plus an L2 penalty (half the squared weights, without intercept)."""
    results = fit_models(
        training_df.withColumn("_group", lit(0)), features, label_column, "_group"
    )
    result = results.get(0, TrainingError("There are no rows to train on"))
    if isinstance(result, TrainingError):
        raise result
    return result


def fit_models(
    training_df: DataFrame,
    features: Sequence[str],
    label_column: str,
    group_column: str,
) -> dict[int, LogisticModel | TrainingError]:
    """Fit one model per value of `group_column`, a low-cardinality, zero-based model id.

    Returns each group's model, or a `TrainingError` explaining why it could not be trained.
    """
    training_df = training_df.select(
        group_column, label_column, *(col(name).cast("double") for name in features)
    ).persist()
    try:
        summaries = training_df.groupBy(group_column).agg(
            count("*").alias("rows"),
            F.sum(label_column).alias("positives"),
            array(*(count(name) for name in (*features, label_column))).alias("filled"),
            *Scaler.aggregates(features),
        )
        states, failures = {}, {}
        for summary in summaries.collect():
            if error_message := _check_training_data(
                summary, [*features, label_column]
            ):
                failures[summary[group_column]] = TrainingError(error_message)
            else:
                scaler = Scaler.from_aggregates(summary, features)
                states[summary[group_column]] = _FitState(
                    scaler, summary["rows"], summary["positives"]
                )
        if states:
            _fit_until_converged(
                _standardise_features(
                    training_df, features, label_column, group_column, states
                ),
                states,
            )
        return failures | {
            model_id: state.model() for model_id, state in states.items()
        }
    finally:
        training_df.unpersist()


def _check_training_data(summary: Row, columns: list[str]) -> str | None:
    for column, non_null_count in zip(columns, summary["filled"]):
        if non_null_count < summary["rows"]:
            return f"Cannot train: {column} is null in {summary['rows'] - non_null_count} rows"
    if summary["positives"] in (0, summary["rows"]):
        return f"Cannot train: all {summary['rows']} rows have the same label"
    return None


class _FitState:
    """Optimiser state for one model. The coefficients are the intercept, then the weights."""

    def __init__(self, scaler: Scaler, rows: int, positives: int):
        self.scaler = scaler
        self.rows = rows
        self.positives = positives
        self.coefficients = np.zeros(len(scaler.means) + 1)
        self.coefficients[0] = math.log(positives / (rows - positives))
        self.converged = False
        self._best = self.coefficients
        self._best_loss = math.inf

    def advance(
        self, loss: float, gradient: list[float], hessian_terms: list[float]
    ) -> None:
        """Take a Newton step, or backtrack by halving the previous step if the loss increased."""
        size = len(self.coefficients)
        penalty = np.diag([0.0] + [1.0] * (size - 1))
        loss += self.coefficients @ penalty @ self.coefficients / 2
        if loss > self._best_loss * (1 + _ROUNDING_TOLERANCE):
            self.coefficients = (self.coefficients + self._best) / 2
            return
        hessian_upper = np.zeros((size, size))
        hessian_upper[np.triu_indices(size)] = hessian_terms
        penalised_gradient = np.array(gradient) + penalty @ self.coefficients
        step = np.linalg.solve(
            hessian_upper + np.triu(hessian_upper, 1).T + penalty, penalised_gradient
        )
        self._best, self._best_loss = self.coefficients, loss
        self.coefficients = self.coefficients - step
        self.converged = penalised_gradient @ step <= _CONVERGENCE_TOLERANCE * loss

    def model(self) -> LogisticModel:
        intercept, *weights = self.coefficients.tolist()
        named_weights = dict(zip(self.scaler.means, weights))
        return LogisticModel(
            self.scaler, named_weights, intercept, self.rows, self.positives
        )


def _fit_until_converged(scaled_df: DataFrame, states: dict[int, _FitState]) -> None:
    for _ in range(_MAX_ITERATIONS):
        for loss_terms in _aggregate_loss_terms(scaled_df, states).collect():
            state = states.get(loss_terms["model"])
            if state and not state.converged:
                state.advance(
                    loss_terms["loss"], loss_terms["gradient"], loss_terms["curvature"]
                )
        if all(state.converged for state in states.values()):
            return
    raise TrainingError(f"The fit did not converge in {_MAX_ITERATIONS} passes")


def _standardise_features(
    training_df: DataFrame,
    features: Sequence[str],
    label_column: str,
    group_column: str,
    states: dict[int, _FitState],
) -> DataFrame:
    """Select `model`, the label `y`, the intercept term `x0` and the scaled features `x1`, ..."""
    means = _model_lookup_sql(
        {model_id: state.scaler.means.values() for model_id, state in states.items()}
    )
    stddevs = _model_lookup_sql(
        {
            model_id: state.scaler.deviations.values()
            for model_id, state in states.items()
        }
    )
    scaled_exprs = (
        f"({x} - {means}[{i}]) / {stddevs}[{i}] AS x{i + 1}"
        for i, x in enumerate(features)
    )
    by_model = training_df.withColumnRenamed(group_column, "model")
    return by_model.selectExpr(
        "model", f"{label_column} AS y", "1D AS x0", *scaled_exprs
    )


def _aggregate_loss_terms(
    scaled_df: DataFrame, states: dict[int, _FitState]
) -> DataFrame:
    """Aggregate the log loss, gradient and upper triangle of the Hessian for each model."""
    input_columns = scaled_df.columns[2:]
    coefficients = _model_lookup_sql(
        {model_id: state.coefficients for model_id, state in states.items()}
    )
    log_odds = " + ".join(f"b[{i}] * {x}" for i, x in enumerate(input_columns))
    gradient = ", ".join(f"sum(error * {x})" for x in input_columns)
    pairs = combinations_with_replacement(input_columns, 2)
    hessian = ", ".join(f"sum(variance * {x_i} * {x_j})" for x_i, x_j in pairs)
    return (
        scaled_df.selectExpr(
            "*",
            f"{coefficients} AS b",
            f"{log_odds} AS z",
            "1 / (1 + exp(-z)) AS p",
            "p - y AS error",
            "p * (1 - p) AS variance",
        )
        .groupBy("model")
        .agg(
            expr("sum(greatest(z, 0) - y * z + log1p(exp(-abs(z)))) AS loss"),
            expr(f"array({gradient}) AS gradient"),
            expr(f"array({hessian}) AS curvature"),
        )
    )


def _model_lookup_sql(values_by_model: dict[int, Iterable[float]]) -> str:
    """Build a SQL expression that looks up the array for each row's model.

    Spark passes a map literal to generated code as an object, so iterations reuse compiled code.
    """
    entries = (
        f"{model_id}, array({', '.join(f'{x:.17e}' for x in values)})"
        for model_id, values in values_by_model.items()
    )
    return f"map({', '.join(entries)})[model]"
