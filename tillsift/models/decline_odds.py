"""Separate the effects of state and payment method on the odds of a false decline.

The model is a logistic regression with an intercept and one indicator per state and per method.
Case counts by state and method (the contingency table cells) are its sufficient statistics. They
stay in Spark: each iteration aggregates them to a few values per weight, and the driver takes a
quasi-Newton step on those aggregates.
"""

import json
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, explode, from_json, lit, log1p

from tillsift.functions.aggregates import sum_columns
from tillsift.functions.periods import REPORT_YEAR
from tillsift.plans.declines.rates import decline_cases
from tillsift.plans.reporting.report import filter_by_creation_year
from tillsift.runtime.scratch import materialize
from tillsift.sources.tables import read_sales

FACTORS = ("uf", "forma_pagamento")
INTERCEPT = "intercept"
# The objective is mean log loss + L2_PENALTY / 2 * the sum of squared indicator weights.
L2_PENALTY = 0.001
GRADIENT_TOLERANCE = 1e-13
MAX_ITERATIONS = 500


class _ObjectiveResult(NamedTuple):
    """The objective value, its gradient, and the Hessian diagonal of the log loss."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_decline_odds(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Return each term's fitted odds ratio and case count, or no rows unless both classes occur."""
    spark = orders.sparkSession
    cells = materialize(
        decline_cases(filter_by_creation_year(orders, year), payments, "uf"), "cells"
    )
    terms = (
        cells.withColumn(INTERCEPT, lit(None).cast("string"))
        .unpivot(["n_cases", "n_hit"], [INTERCEPT, *FACTORS], "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(*sum_columns("n_cases", "n_hit"))
        .orderBy("factor_value", "factor")
        .toArrow()
    )
    totals = terms[:1].to_pylist()
    if not totals or totals[0]["n_hit"] in (0, totals[0]["n_cases"]):
        terms, weights = terms[:0], np.zeros(0)
    else:
        indexed_terms = spark.createDataFrame(
            terms.append_column("term", [np.arange(len(terms))])
        )
        objective = partial(
            _evaluate_objective,
            _with_term_indices(cells, indexed_terms),
            totals[0]["n_cases"],
        )
        initial_weights = np.zeros(len(terms))
        initial_weights[0] = np.log(
            totals[0]["n_hit"] / (totals[0]["n_cases"] - totals[0]["n_hit"])
        )
        weights = _minimise(objective, initial_weights, np.array(terms["factor"]))
    odds_ratios = terms.drop_columns("n_hit").append_column(
        "odds_ratio", [np.exp(weights)]
    )
    return spark.createDataFrame(odds_ratios)


def _with_term_indices(cells: DataFrame, indexed_terms: DataFrame) -> DataFrame:
    """Return each cell's counts and a ``terms`` array of weight indices (0 is the intercept)."""
    for factor in FACTORS:
        factor_terms = indexed_terms.filter(col("factor") == factor).select(
            "factor_value", "term"
        )
        cells = cells.join(factor_terms.toDF(factor, f"{factor}_term"), factor)
    terms = array(lit(0), *(f"{factor}_term" for factor in FACTORS)).cast("array<int>")
    return materialize(cells.select(terms.alias("terms"), "n_cases", "n_hit"), "cells")


def _evaluate_objective(
    cells: DataFrame, n_cases: int, weights: np.ndarray
) -> _ObjectiveResult:
    weights_array = from_json(lit(json.dumps(weights.tolist())), "array<double>")
    log_odds: Column = sum(
        weights_array[col("terms")[i]] for i in range(1 + len(FACTORS))
    )
    cases = col("n_cases")
    positives = col("n_hit")
    probability = 1 / (1 + exp(-log_odds))
    exprs = {
        "loss": cases * log1p(exp(log_odds)) - positives * log_odds,
        "gradient": cases * probability - positives,
        "curvature": cases * probability * (1 - probability),
    }
    per_term = cells.withColumns(exprs).select(explode("terms").alias("term"), *exprs)
    term_sums = per_term.groupBy("term").agg(*sum_columns(*exprs)).collect()
    loss, gradient, curvature = np.array(sorted(term_sums))[:, 1:].T / n_cases
    penalised = np.append(0, weights[1:])
    return _ObjectiveResult(
        loss[0] + L2_PENALTY / 2 * penalised @ penalised,
        gradient + L2_PENALTY * penalised,
        curvature,
    )


def _minimise(
    objective: Callable[[np.ndarray], _ObjectiveResult],
    weights: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    """Minimise with preconditioned BFGS; updates only need to capture cross-factor dependence."""
    current, history = objective(weights), []
    for _ in range(MAX_ITERATIONS):
        if np.abs(current.gradient).max() < GRADIENT_TOLERANCE:
            break
        residual, alphas = current.gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ residual / (weight_delta @ grad_delta))
            residual = residual - alphas[-1] * grad_delta
        step = _newton_step(residual, current.curvature, factors)
        for weight_delta, grad_delta in history:
            step += weight_delta * (
                alphas.pop() - grad_delta @ step / (weight_delta @ grad_delta)
            )

        step /= max(1.0, np.abs(step).max())
        while (
            candidate := objective(weights - step)
        ).loss > current.loss + GRADIENT_TOLERANCE:
            step /= 2
        if step @ (current.gradient - candidate.gradient) > 0:
            history.append((step, current.gradient - candidate.gradient))
        weights, current = weights - step, candidate
    return weights


def _newton_step(
    gradient: np.ndarray, curvature: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the closed-form Newton step, which is exact when the factors are independent."""
    step = np.zeros_like(gradient)
    for factor in FACTORS:
        mask = factors == factor
        hessian_diag = curvature[mask]
        penalised_diag = curvature[mask] + L2_PENALTY
        diag_step = (
            gradient[mask] - hessian_diag * gradient[0] / curvature[0]
        ) / penalised_diag
        coupling = hessian_diag / penalised_diag
        step[mask] = diag_step + coupling * (hessian_diag @ diag_step) / (
            L2_PENALTY * coupling.sum()
        )
    step[0] = (gradient[0] - curvature @ step) / curvature[0]
    return step


def false_decline_drivers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the effect of each state and payment method on the odds of a false decline."""
    return fit_decline_odds(*read_sales(spark, data_dir), year)
