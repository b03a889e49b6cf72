"""Two exact model fitting routines in which every pass over the data is a standard aggregation."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    explode,
    lit,
    posexplode,
    struct,
    to_json,
)

from surebook.functions.quoting import sql_literal
from surebook.operators.frames import literal_numbers
from surebook.operators.joins import Lookup
from surebook.operators.ordered import SlicedWindow, row_index
from surebook.sources.workspace import materialize

_MAX_NEWTON_STEPS = 200
_NEWTON_TOLERANCE = 1e-6
_MAX_IPF_ITERATIONS = 100_000
# Absolute and relative tolerances for the difference between a level's fitted and observed event counts.
_EVENTS_OFF, _SHARE_OFF = 0.005, 0.00005


def fit_ridge_logistic(
    cells: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> np.ndarray | None:
    """Return the intercept and coefficients of a ridge logistic regression, or None unless both classes occur.

    Each cell holds the ``features``, ``trials`` and ``events``. The fit minimises the negative log-likelihood
    plus ``penalty`` / 2 times the sum of squared coefficients, excluding the intercept. With few features,
    Newton's method reaches high precision in a handful of passes, whereas L-BFGS needs dozens.
    """
    events, trials = cells.selectExpr("sum(events)", "sum(trials)").collect()[0]
    if not events or events == trials:
        return None
    penalties = np.array([0.0] + [penalty] * len(features))
    coefficients = np.array(
        [np.log(events / (trials - events))] + [0.0] * len(features)
    )
    step = np.zeros_like(coefficients)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = coefficients + step
        loss, gradient, hessian = _logistic_derivatives(
            cells, ["1D", *features], candidate
        )
        loss += penalties @ candidate**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * coefficients
        )
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return coefficients + step
    raise ArithmeticError("The logistic fit did not converge.")


def _logistic_derivatives(
    cells: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    # Passing the coefficients as one array keeps them out of the generated code, so it is compiled only once.
    weights = f"array({', '.join(sql_literal(float(value)) for value in coefficients)})"
    logit = f"aggregate(zip_with({weights}, array({', '.join(features)}), (w, x) -> w * x), 0D, (a, b) -> a + b)"
    upper_indices = np.triu_indices(len(features))
    sums = np.array(
        cells.selectExpr("*", f"{logit} AS logit")
        .selectExpr("*", "1 / (1 + exp(-logit)) AS chance")
        .selectExpr(
            "sum(trials * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - events * logit)",
            *(f"sum((trials * chance - events) * {feature})" for feature in features),
            *(
                f"sum(trials * chance * (1 - chance) * {features[i]} * {features[j]})"
                for i, j in zip(*upper_indices)
            ),
        )
        .collect()[0]
    )
    hessian = np.zeros((len(features), len(features)))
    hessian[upper_indices] = hessian.T[upper_indices] = sums[len(features) + 1 :]
    return sums[0], sums[1 : len(features) + 1], hessian


def fit_multiplicative_rates(
    cells: DataFrame, factors: Sequence[str], events_col: str, exposure_col: str
) -> DataFrame:
    """Add ``fitted_rate``, a product of per-level multipliers that reproduces each factor level's event total.

    Uses iterative proportional fitting (IPF). The cells are materialized once and never collected. Each step sums
    the fitted events by level, so only the model parameters (one per level) are passed between steps.
    """
    indexed_df = _with_level_indices(materialize(cells), factors)

    def sum_by_level(amount: Column) -> np.ndarray:
        exploded_df = indexed_df.select(
            amount.alias("amount"), posexplode("_levels").alias("factor", "level")
        )
        return np.array(
            sorted(exploded_df.groupBy("level", "factor").sum("amount").collect()),
            float,
        ).reshape(-1, 3)

    _, factor_ids, observed = sum_by_level(col(events_col)).T

    def predict_rate(log_params: np.ndarray) -> Column:
        multipliers = literal_numbers(np.exp(log_params) * (observed > 0))
        return aggregate(
            "_levels", lit(1.0), lambda acc, level: acc * multipliers[level]
        )

    log_params = _run_ipf(
        lambda x: sum_by_level(col(exposure_col) * predict_rate(x))[:, 2],
        observed,
        factor_ids,
    )
    return indexed_df.withColumn("fitted_rate", predict_rate(log_params)).drop(
        "_levels"
    )


def _with_level_indices(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add a ``_levels`` index array and materialize the result. All factors share one zero-based index space."""
    level_keys = [
        to_json(struct(lit(index), factor)) for index, factor in enumerate(factors)
    ]
    levels_df = materialize(
        cells.select(explode(array(*level_keys)).alias("_level")).distinct()
    )
    level_indices_df = SlicedWindow(levels_df, [col("_level")]).annotate(
        levels_df, _number=row_index()
    )
    lookup = Lookup(
        materialize(level_indices_df.select("_level", "_number")), ["_level"]
    )
    indexed_df = cells.withColumn("_levels", array().cast("array<bigint>"))
    for level_key in level_keys:
        joined_df = lookup.join(
            indexed_df.withColumn("_level", level_key),
            like=cells.withColumn("_level", level_key),
        )
        indexed_df = joined_df.select(
            *cells.columns, array_append("_levels", col("_number")).alias("_levels")
        )
    return materialize(indexed_df)


def _run_ipf(
    predict: Callable[[np.ndarray], np.ndarray],
    observed: np.ndarray,
    factor_ids: np.ndarray,
) -> np.ndarray:
    """Run iterative proportional fitting and return the log multiplier of each level.

    When few cells have events, plain IPF takes hundreds of passes to converge. Each iteration therefore extrapolates
    along the previous update for as long as the direction stays consistent (Nesterov momentum with restarts).
    """
    previous = np.zeros(len(observed))
    lookahead = np.zeros(len(observed))
    streak = 0
    for _ in range(_MAX_IPF_ITERATIONS):
        log_params = lookahead.copy()
        for factor_id in range(int(factor_ids.max(initial=0)) + 1):
            predicted = predict(log_params)
            if np.allclose(predicted, observed, _SHARE_OFF, _EVENTS_OFF):
                return log_params
            mask = (factor_ids == factor_id) & (observed > 0)
            log_params[mask] += np.log(observed[mask] / predicted[mask])
        streak = (
            streak + 1
            if previous.any() and (log_params - lookahead) @ (log_params - previous) > 0
            else 0
        )
        previous, lookahead = log_params, log_params + streak / (streak + 3) * (
            log_params - previous
        )
    raise ArithmeticError("The multiplicative fit did not converge.")
