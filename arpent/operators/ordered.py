"""Window functions over groups that may be too large for one task.

A standard window processes each group in a single task. Here, only oversized groups are range-partitioned into
consecutive *slices*. The window runs on each slice independently, and the result is combined with an aggregate
carried over from the group's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column
from arpent.operators.skew import (
    broadcast_if_small,
    estimated_tasks,
    join_lookup,
    large_groups,
    max_group_rows,
)
from arpent.scratch import materialize

# Slice id for rows whose group fits in a single task.
_UNSPLIT = -1


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first). Create instances with ``of``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Detect oversized groups and split them into slices. Rows that tie on ``order`` stay in the same slice."""
        if not estimated_tasks(df):
            return cls(df, keys, order)
        hot_keys = materialize(large_groups(df, keys))
        num_hot_keys, num_hot_rows = hot_keys.selectExpr(
            "count(*)", "sum(_size)"
        ).first()
        if not num_hot_keys:
            return cls(df, keys, order)
        hot_keys = broadcast_if_small(hot_keys.drop("_size"), num_hot_keys)
        num_slices = num_hot_rows // max_group_rows(df.sparkSession) + 1
        # Range boundaries are sampled, so materialize the slice ids to keep them consistent in later steps.
        sliced = join_lookup(df, hot_keys, keys, "left_semi").repartitionByRange(
            num_slices, *keys, *order
        )
        unsplit = join_lookup(df, hot_keys, keys, "left_anti").withColumn(
            "_slice", F.lit(_UNSPLIT)
        )
        return cls(
            unsplit.union(
                materialize(sliced.withColumn("_slice", F.spark_partition_id()))
            ),
            keys,
            order,
            num_slices,
        )

    def with_previous(self, name: str, value: ColumnOrName) -> Self:
        """Add the last non-null ``value`` among the group's preceding rows."""
        value = as_column(value)
        last_non_null = partial(F.last, ignorenulls=True)
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        df, carry = self._carry(last_in_slice, last_non_null)
        return self._add(
            df,
            name,
            F.coalesce(last_non_null(value).over(_preceding_rows(self._window)), carry),
        )

    def with_running_total(self, name: str, value: ColumnOrName) -> Self:
        """Add the cumulative sum of ``value`` within the group, including the current row and its ties."""
        df, carry = self._carry(F.sum(value), F.sum)
        return self._add(
            df,
            name,
            F.zeroifnull(F.sum(value).over(self._window)) + F.zeroifnull(carry),
        )

    def with_rank(self, name: str) -> Self:
        """Add the row's 1-based rank within its group. Ties share a rank and leave gaps."""
        df, carry = self._carry(F.count("*"), F.sum)
        return self._add(
            df, name, F.rank().over(self._window).cast("bigint") + F.zeroifnull(carry)
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop("_slice")

    @property
    def _window(self) -> WindowSpec:
        partition_keys = [*self.keys, "_slice"] if self.slices else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def _carry(
        self, slice_agg: Column, combine_slices: Callable[[str], Column]
    ) -> tuple[DataFrame, Column]:
        """Return the rows and a column holding the aggregate over the preceding slices of each row's group."""
        if not self.slices:
            return self.rows, F.lit(None)
        slice_keys = [*self.keys, "_slice"]
        preceding_slices = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        carry_by_slice = (
            self.rows.filter(f"_slice != {_UNSPLIT}")
            .groupBy(*slice_keys)
            .agg(slice_agg.alias("_carry"))
            .withColumn("_carry", combine_slices("_carry").over(preceding_slices))
            .filter("_carry IS NOT NULL")
        )
        # Only a slice's first group can start in an earlier slice, so the lookup has at most one row per slice.
        return join_lookup(
            self.rows, broadcast_if_small(carry_by_slice, self.slices), slice_keys
        ), F.col("_carry")

    def _add(self, df: DataFrame, name: str, column: Column) -> Self:
        return replace(self, rows=df.withColumn(name, column).drop("_carry"))
