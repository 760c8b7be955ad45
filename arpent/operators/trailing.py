"""Exact rolling 12-month medians. Each price falls in twelve windows, so prices are pre-aggregated before exploding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.functions.numbers import nan_to_null
from arpent.functions.periods import month_number, split_month_number
from arpent.operators.quantiles import aggregate_with_quantiles
from arpent.operators.skew import (
    has_large_group,
    join_lookup,
    large_groups,
    max_group_rows,
    materialize_lookup,
)
from arpent.schemas import PRICE_KEY
from arpent.scratch import materialize

_WINDOW_MONTHS = 12
_BINS_PER_LOG_UNIT = 256


def trailing_year_prices(sales_df: DataFrame) -> DataFrame:
    """Compute the trailing 12-month count, median and mean per postal code and month in ``filter_dated_sales`` output."""
    spark = sales_df.sparkSession
    keys = ["code_postal"]
    prices_df = materialize(
        sales_df.select(*keys, month_number().alias("sold_in"), "prix_m2")
    )
    # Postal codes vary widely in size, so target a quarter of the row limit per partition on average.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        4 * prices_df.count() // max_group_rows(spark) + 1,
    )
    if not has_large_group(sales_df, keys):
        return _small_group_stats(prices_df, num_partitions)

    hot_keys_df = materialize_lookup(large_groups(prices_df, keys))
    small_stats_df = _small_group_stats(
        join_lookup(prices_df, hot_keys_df, keys, "left_anti"), num_partitions
    )
    skewed_df = materialize(
        join_lookup(prices_df, hot_keys_df, keys, "left_semi")
    ).withColumn("count", F.lit(1))
    return small_stats_df.union(
        _window_stats(materialize(_collapse_non_median_bins(skewed_df)))
    )


def _small_group_stats(prices_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute rolling statistics partitioned by postal code, shuffling each price once instead of once per window."""
    return _window_stats(
        _collapse_tail_prices(prices_df.repartition(num_partitions, "code_postal")),
        groups_fit_a_task=True,
    )


def _window_stats(prices_df: DataFrame, groups_fit_a_task: bool = False) -> DataFrame:
    """Compute rolling statistics from weighted rows, each representing ``count`` prices that sum to ``amount``."""
    trailing_df = aggregate_with_quantiles(
        _explode_to_windows(prices_df),
        ["code_postal", "month"],
        "prix_m2",
        {"prix_m2_median_12m": 0.5},
        "sum(IF(sold_in = month, count, 0)) AS nb_transactions",
        "sum(count) AS nb_12m",
        "sum(amount) / sum(count) AS prix_m2_moyen_12m",
        weight="count",
        groups_fit_a_task=groups_fit_a_task,
    )
    return (
        trailing_df.filter("nb_transactions > 0")
        .withColumns(split_month_number("month"))
        .select(
            *PRICE_KEY,
            "nb_transactions",
            "nb_12m",
            "prix_m2_median_12m",
            "prix_m2_moyen_12m",
        )
    )


def _explode_to_windows(df: DataFrame) -> DataFrame:
    """Repeat each row for every ``month`` whose trailing window includes it."""
    return df.selectExpr(
        "*", f"explode(sequence(sold_in, sold_in + {_WINDOW_MONTHS - 1})) AS month"
    )


def _collapse_tail_prices(prices_df: DataFrame) -> DataFrame:
    """Collapse prices too low or too high to be a median into weighted rows at the month's minimum and maximum.

    A window's median lies between the lowest and highest middle prices of its months. A price outside that range
    for all months sharing a window with it is therefore on the same side of every median it contributes to.
    """
    month_window = "PARTITION BY code_postal, sold_in"
    offset = _WINDOW_MONTHS - 1
    overlap_window = f"PARTITION BY code_postal ORDER BY sold_in RANGE BETWEEN {offset} PRECEDING AND {offset} FOLLOWING"
    ranked_df = prices_df.withColumn("price", nan_to_null("prix_m2")).selectExpr(
        "*",
        f"row_number() OVER ({month_window} ORDER BY price NULLS LAST) AS place",
        f"count(price) OVER ({month_window}) AS size",
    )
    flagged_df = ranked_df.withColumn(
        "middle", F.expr("IF(2 * place BETWEEN size AND size + 2, price, NULL)")
    ).selectExpr(
        "*",
        f"price < min(middle) OVER ({overlap_window}) AS cheap",
        f"price > max(middle) OVER ({overlap_window}) AS dear",
    )

    def build_tail_sum(value_expr: str) -> str:
        clauses = (
            f"WHEN {tail} THEN sum(IF({tail}, {value_expr}, 0)) OVER ({month_window})"
            for tail in ("cheap", "dear")
        )
        return f"CASE {' '.join(clauses)} ELSE {value_expr} END"

    return (
        flagged_df.selectExpr(
            "*",
            f"{build_tail_sum('1')} AS count",
            f"{build_tail_sum('prix_m2')} AS amount",
        )
        .filter("place IN (1, size) OR (cheap OR dear) IS NOT TRUE")
        .select("code_postal", "sold_in", "prix_m2", "count", "amount")
    )


def _collapse_non_median_bins(prices_df: DataFrame) -> DataFrame:
    """Collapse each narrow monthly price bin to its mean, unless the bin contains a window's median.

    Prices stay within their bins, so the count, mean and median of every window are preserved.
    """
    bin_keys = ["code_postal", "sold_in", "bin"]
    total = F.expr("sum(count) AS count")
    binned_df = prices_df.selectExpr(
        "*", f"floor(ln(prix_m2) * {_BINS_PER_LOG_UNIT}) AS bin"
    )
    histograms_df = (
        _explode_to_windows(binned_df.groupBy(*bin_keys).agg(total))
        .groupBy("code_postal", "month", "bin")
        .agg(total)
    )
    median_bins_df = (
        histograms_df.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY code_postal, month ORDER BY bin) AS up_to",
            "sum(count) OVER (PARTITION BY code_postal, month) AS size",
        )
        .filter("2 * up_to >= size AND 2 * (up_to - count) <= size")
        .selectExpr(
            "code_postal",
            f"explode(sequence(month - {_WINDOW_MONTHS - 1}, month)) AS sold_in",
            "bin",
        )
        .distinct()
        .withColumn("needed", F.lit(True))
    )
    return (
        join_lookup(binned_df, materialize_lookup(median_bins_df), bin_keys)
        .groupBy(*bin_keys, F.expr("IF(needed, prix_m2, NULL) AS exact"))
        .agg(*exprs(total, "sum(prix_m2 * count) AS amount"))
        .selectExpr(
            "code_postal",
            "sold_in",
            "coalesce(exact, amount / count) AS prix_m2",
            "count",
            "amount",
        )
    )
