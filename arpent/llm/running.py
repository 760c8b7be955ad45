"""Skew-resistant running totals per key. Each key's rows are split into ordered slices distributed across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arpent.operators.skew import max_group_rows


def hash_slice(spark: SparkSession, hash_column: str, max_key_rows: int) -> Column:
    """Return enough leading bits of a 64-bit hash to fit each slice in a task and spread a key across all tasks.

    Slices preserve hash order, so the slice count does not affect running totals computed in that order.
    """
    n_slices = max(
        max_key_rows // max_group_rows(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return F.shiftright(hash_column, 64 - n_slices.bit_length())


def compute_slice_offsets(
    df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the ``offset`` for each key and ``slice``: the total weight of that key's preceding slices."""
    totals = df.groupBy(*keys, "slice").agg(F.sum(weight).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("slice"))
    return totals.select(
        *keys, "slice", (running_total - F.col("total")).alias("offset")
    )


def with_exclusive_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``: the total weight of the key's preceding rows, ordered by ``slice`` and then ``order_by``.

    Keys must not be null. Pass ``offsets`` if they can be computed more cheaply than by scanning ``df`` twice.
    """
    offsets = compute_slice_offsets(df, keys, weight) if offsets is None else offsets
    slice_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.withColumn(
        "before", F.sum(weight).over(slice_window) - weight
    ).join(offsets, [*keys, "slice"])
    return with_offsets.withColumn("before", F.expr("before + offset")).drop("offset")
