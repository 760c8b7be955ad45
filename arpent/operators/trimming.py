"""Sigma clipping for an outlier-resistant mean price per postal code.

Each iteration removes prices whose logarithm is too many standard deviations from the mean of the remaining log
prices, until none are removed. Postal codes that fit in one task run all their iterations there; larger ones
are processed together using distributed aggregations.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.cleaning import union_batches
from arpent.operators.skew import broadcast_if_small, join_lookup, max_group_rows
from arpent.scratch import materialize

_GROUP_KEYS = ("code_postal",)
_RESULT_COLUMNS = {
    "nb_transactions": "bigint",
    "nb_retenus": "bigint",
    "nb_rounds": "int",
    "prix_m2_moyen": "double",
    "prix_m2_min": "double",
    "prix_m2_max": "double",
}
# Prevents floating-point error from removing a price that lies exactly on the threshold.
_TOLERANCE = 1e-6


def trim_until_stable(sales_df: DataFrame, n_sigma: float = 3) -> DataFrame:
    """Sigma-clip each postal code, returning initial and final counts, iterations with removals, and price statistics."""
    prices_df = materialize(sales_df.groupBy(*_GROUP_KEYS, "prix_m2").count())
    group_stats_df = prices_df.groupBy(*_GROUP_KEYS).agg(
        *exprs(
            "count(*) AS size",
            "sum(count) AS nb_transactions",
            "sum(count * ln(prix_m2)) / sum(count) AS centre",
        )
    )
    large_groups_df = materialize(
        group_stats_df.where(f"size > {max_group_rows(sales_df.sparkSession)}")
    )
    small_stats_df = (
        join_lookup(prices_df, large_groups_df, _GROUP_KEYS, "left_anti")
        .groupBy(*_GROUP_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(prix_m2, count))) AS prices"))
        .select(
            *_GROUP_KEYS,
            _trim_in_task(n_sigma)("prices.prix_m2", "prices.count").alias("outcome"),
        )
        .select(*_GROUP_KEYS, "outcome.*")
    )
    return union_batches(
        [small_stats_df, *_trim_distributed(prices_df, large_groups_df, n_sigma)]
    )


def _trim_distributed(
    prices_df: DataFrame, group_stats_df: DataFrame, n_sigma: float
) -> Iterator[DataFrame]:
    """Yield the results for the postal codes that converge in each iteration.

    A postal code's remaining prices always form one interval, so iterations carry its bounds instead of its rows.
    """
    active_df = group_stats_df.selectExpr(
        "*", "0 AS nb_rounds", "double('-inf') AS low", "double('inf') AS high"
    )
    while active_count := active_df.count():
        remaining_df = join_lookup(
            prices_df, broadcast_if_small(active_df, active_count), _GROUP_KEYS, "inner"
        ).where("ln(prix_m2) >= low AND ln(prix_m2) <= high")
        # Compute moments around the previous mean for numerical stability.
        moments_df = remaining_df.groupBy(
            *_GROUP_KEYS, "nb_transactions", "nb_rounds", "centre", "low", "high"
        ).agg(
            *exprs(
                "sum(count) AS nb_retenus",
                "sum(count * (ln(prix_m2) - centre)) / sum(count) AS shift",
                "sum(count * pow(ln(prix_m2) - centre, 2)) / sum(count) AS mean_square",
                "sum(count * prix_m2) / sum(count) AS prix_m2_moyen",
                "min(prix_m2) AS prix_m2_min",
                "max(prix_m2) AS prix_m2_max",
            )
        )
        threshold_expr = f"({n_sigma} * sqrt(greatest(mean_square - shift * shift, 0)) + {_TOLERANCE})"
        bounds_df = materialize(
            moments_df.selectExpr(
                *_GROUP_KEYS,
                *_RESULT_COLUMNS,
                f"greatest(low, centre + shift - {threshold_expr}) AS low",
                f"least(high, centre + shift + {threshold_expr}) AS high",
                "centre + shift AS centre",
            )
        )
        has_converged = F.expr("ln(prix_m2_min) >= low AND ln(prix_m2_max) <= high")
        yield bounds_df.where(has_converged).select(*_GROUP_KEYS, *_RESULT_COLUMNS)
        active_df = bounds_df.where(~has_converged).withColumn(
            "nb_rounds", F.expr("nb_rounds + 1")
        )


def _trim_in_task(n_sigma: float) -> Callable[[str, str], Column]:
    """Build a pandas UDF that sigma-clips each postal code from its distinct prices and their counts."""

    def trim_group(prices: np.ndarray, counts: np.ndarray) -> tuple:
        initial_count, n_iter = counts.sum(), 0
        while True:
            residuals = np.log(prices) - np.average(np.log(prices), weights=counts)
            is_inlier = (
                np.abs(residuals)
                <= n_sigma * np.sqrt(np.average(residuals**2, weights=counts))
                + _TOLERANCE
            )
            if is_inlier.all():
                return (
                    initial_count,
                    counts.sum(),
                    n_iter,
                    np.average(prices, weights=counts),
                    prices.min(),
                    prices.max(),
                )
            prices = prices[is_inlier]
            counts = counts[is_inlier]
            n_iter = n_iter + 1

    @F.pandas_udf(
        ", ".join(f"{name} {sql_type}" for name, sql_type in _RESULT_COLUMNS.items())
    )
    def trim_groups_udf(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(trim_group, prices, counts), columns=list(_RESULT_COLUMNS)
        )

    return trim_groups_udf
