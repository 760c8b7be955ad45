"""Exact interpolated quantiles for groups of any size.

Spark's ``percentile`` is exact, but keeps all distinct values of a group in one task's memory. A quantile
only depends on the values at two ranks, so the cardinality of large groups is reduced first:

1. A histogram built with map-side aggregation finds the *brackets*: narrow value ranges that contain the
   target ranks. Bin resolution grows with the input size, so a second pass is only needed when values are
   concentrated within a fraction of a percent.
2. Every value outside the brackets is snapped to a bracket boundary. This preserves the sort order and the
   values at the target ranks while leaving few distinct values per group.

``percentile`` then returns the same result in bounded memory, and a large group's rows are never shuffled.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.skew import (
    broadcast_if_small,
    estimated_tasks,
    join_lookup,
    max_group_rows,
)
from arpent.scratch import materialize

# Bins per unit of log(value): the minimum and maximum for the first pass, then the resolution of each refinement
# pass. The last one exceeds double precision.
_COARSEST, _FINEST_AT_FIRST = 2**8, 2**16
_BIN_RESOLUTIONS = (2**24, 2**40, 2**56)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *aggregates: Column | str,
    weight: str = "1L",
    groups_fit_a_task: bool = False,
) -> DataFrame:
    """Group rows and compute exact quantiles of one column, along with any other aggregates.

    An input that fits in one task is scanned once. Larger inputs are also scanned eagerly during this call to
    build the histogram, so materialize them if they are expensive to recompute.

    Args:
        df: The DataFrame to aggregate.
        keys: At least one grouping column. Null keys form their own groups.
        value_col: The numeric column. Null and NaN are ignored.
        probabilities: Mapping of output column name to quantile probability, between 0 and 1.
        aggregates: Additional aggregates, as columns or SQL strings. They appear before the quantiles.
        weight: A frequency column giving the number of occurrences each row represents.
        groups_fit_a_task: Whether the caller guarantees that every group fits in one task. Skips the histogram.
    """
    df = df.selectExpr(
        "*",
        f"nanvl(CAST({value_col} AS double), NULL) AS _value",
        f"{weight} AS _weight",
    )
    if not groups_fit_a_task and estimated_tasks(df.select(*keys, "_value")):
        df = _snap_to_brackets(df, keys, probabilities.values())
    # Spark evaluates the repeated call once, so all quantiles share one aggregation buffer.
    percentile_sql = f"percentile(_value, array({', '.join(f'{p}D' for p in probabilities.values())}), _weight)"
    quantile_exprs = (
        f"{percentile_sql}[{index}] AS {name}"
        for index, name in enumerate(probabilities)
    )
    return df.groupBy(*keys).agg(*exprs(*aggregates, *quantile_exprs))


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], *aggregates: Column | str
) -> DataFrame:
    """Compute ``nb_transactions``, the given aggregates and the median ``prix_m2`` (``prix_m2_median``) per group."""
    return aggregate_with_quantiles(
        df,
        keys,
        "prix_m2",
        {"prix_m2_median": 0.5},
        "count(*) AS nb_transactions",
        *aggregates,
    )


def _snap_to_brackets(
    df: DataFrame, keys: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    """Snap a large group's out-of-bracket values up to the next bracket, or down to the last one."""
    values = df.filter("_value IS NOT NULL").select(*keys, "_value", "_weight")
    brackets, num_brackets = _find_brackets(values, keys, probabilities)
    group_brackets = brackets.groupBy(*keys).agg(
        *exprs(
            "sort_array(collect_list(struct(_low, _high))) AS _brackets",
            "max(_high) AS _top",
        )
    )
    # Each quantile needs two ranks, so a group has at most two brackets per quantile.
    when_clauses = " ".join(
        f"WHEN _value <= get(_brackets, {index})._high THEN greatest(_value, get(_brackets, {index})._low)"
        for index in range(2 * len(probabilities))
    )
    snapped = F.expr(
        f"CASE {when_clauses} WHEN _value > _top THEN _top ELSE _value END"
    )
    return join_lookup(
        df, broadcast_if_small(group_brackets, num_brackets), keys
    ).withColumn("_value", snapped)


def _find_brackets(
    values: DataFrame, keys: Sequence[str], probabilities: Collection[float]
) -> tuple[DataFrame, int]:
    """Return the brackets of large groups and the bracket count. Each fits in a task or has one distinct value."""
    row_limit = max_group_rows(values.sparkSession)
    # The histogram is computed anyway, so include medium-sized groups to avoid shuffling them too.
    group_size_filter = f"_total > {row_limit // 100}"
    candidates = values.selectExpr(
        "*", "0L AS _below", "CAST(NULL AS bigint) AS _total"
    )
    for resolution in (
        min(max(_COARSEST, 64 * estimated_tasks(values)), _FINEST_AT_FIRST),
        *_BIN_RESOLUTIONS,
    ):
        brackets = materialize(
            _bins_at_ranks(candidates, keys, probabilities, resolution).filter(
                group_size_filter
            )
        )
        num_brackets, num_oversized = brackets.selectExpr(
            "count(*)", f"count_if(_size > {row_limit} AND _low < _high)"
        ).first()
        if not num_oversized:
            break
        candidates = join_lookup(
            values, broadcast_if_small(brackets, num_brackets), keys, "inner"
        ).filter("_value >= _low AND _value <= _high")
    return brackets, num_brackets


def _bins_at_ranks(
    candidates: DataFrame,
    keys: Sequence[str],
    probabilities: Collection[float],
    resolution: int,
) -> DataFrame:
    """Bin the candidates and keep the bins that contain a target rank.

    ``_below`` counts the group's values below the candidate's bracket in the input, and below the bin in the output.
    ``_total`` is the group size, computed in the first pass.
    """
    bin_index = F.expr(
        f"rint(signum(_value) * log1p(abs(_value)) * {resolution}) AS _bin"
    )
    bins = candidates.groupBy(*keys, "_below", "_total", bin_index).agg(
        *exprs("sum(_weight) AS _size", "min(_value) AS _low", "max(_value) AS _high")
    )
    bracket_window = Window.partitionBy(*keys, "_below")
    ranked_bins = bins.withColumns(
        {
            "_below": F.expr("_below - _size")
            + F.sum("_size").over(bracket_window.orderBy("_bin")),
            "_total": F.coalesce("_total", F.sum("_size").over(bracket_window)),
        }
    )
    return ranked_bins.filter(
        " OR ".join(
            f"(_below <= ceil((_total - 1) * {p}D) AND _below + _size > floor((_total - 1) * {p}D))"
            for p in probabilities
        )
    )
