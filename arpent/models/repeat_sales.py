"""The repeat-sales price index of Bailey, Muth and Nourse (1963)."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from arpent.functions.columns import exprs

# Convergence tolerance, relative to the initial residual.
_RESIDUAL_TOLERANCE = 1e-15


def fit_repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Fit a quarterly price index to the log price ratios of repeat-sale pairs.

    Comparing sales of the same flat controls for changes in the sales mix. The earliest quarter of each
    connected component has a base value of 100. Spark aggregates the pairs into the normal equations, whose size
    depends only on the number of quarters: 190 sums for five years, regardless of the number of sales.
    """

    def quarter_number_sql(date_expr: str) -> str:
        return f"year({date_expr}) * 4 + quarter({date_expr}) - 1"

    quarter_pairs = (
        pairs.selectExpr(
            f"{quarter_number_sql('date_sub(date_mutation, days_held)')} AS bought",
            f"{quarter_number_sql('date_mutation')} AS sold",
            "price_ratio",
        )
        .where("bought != sold")
        .groupBy("bought", "sold")
        .agg(*exprs("count(*) AS pairs", "sum(ln(price_ratio)) AS log_gain"))
    )
    return pairs.sparkSession.createDataFrame(
        _solve_normal_equations(quarter_pairs.toArrow().to_pandas())
    )


def _solve_normal_equations(quarter_pairs: pd.DataFrame) -> pa.Table:
    """Solve the normal equations with a matrix-free method, since mistyped years can add many quarters."""
    quarters = np.union1d(quarter_pairs.bought, quarter_pairs.sold)
    buy_idx = np.searchsorted(quarters, quarter_pairs.bought)
    sell_idx = np.searchsorted(quarters, quarter_pairs.sold)
    num_quarters = len(quarters)
    weights = quarter_pairs.pairs.to_numpy()
    pair_counts = np.bincount(buy_idx, weights, num_quarters) + np.bincount(
        sell_idx, weights, num_quarters
    )
    is_free = _find_base_quarters(buy_idx, sell_idx, num_quarters) != np.arange(
        num_quarters
    )

    def sum_net_gains(gains: np.ndarray) -> np.ndarray:
        return is_free * (
            np.bincount(sell_idx, gains, num_quarters)
            - np.bincount(buy_idx, gains, num_quarters)
        )

    log_index = _conjugate_gradient(
        lambda x: sum_net_gains(weights * (x[sell_idx] - x[buy_idx])),
        target=sum_net_gains(quarter_pairs.log_gain.to_numpy()),
        diagonal=pair_counts,
    )
    return pa.table(
        {
            "annee": quarters // 4,
            "trimestre": quarters % 4 + 1,
            "nb_pairs": pair_counts.astype(np.int64),
            "indice": 100 * np.exp(log_index),
        }
    )


def _find_base_quarters(
    buy_idx: np.ndarray, sell_idx: np.ndarray, num_quarters: int
) -> np.ndarray:
    """Return the index of the earliest quarter in each quarter's connected component."""
    base_idx = np.arange(num_quarters)
    while (base_idx[buy_idx] != base_idx[sell_idx]).any():
        earlier, later = np.sort([base_idx[buy_idx], base_idx[sell_idx]], axis=0)
        np.minimum.at(base_idx, later, earlier)
        base_idx = base_idx[base_idx]
    return base_idx


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = target``, using its diagonal as a Jacobi preconditioner."""
    solution, residual = np.zeros(len(target)), target
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _RESIDUAL_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + direction * (error / previous_error)
    return solution
