"""Assign groups of rows to shards with best-fit-decreasing bin packing, without splitting a group.

Spark computes a histogram of group sizes, and only that histogram is packed on the driver. The resulting plan
specifies how many groups of each size go to each shard. Spark then assigns groups by their rank within each size.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column
from arpent.llm.bin_packing import Bin, best_fit_decreasing, pack_into_bins
from arpent.llm.frames import pack_rows, unpack_rows
from arpent.llm.running import (
    hash_slice,
    compute_slice_offsets,
    with_exclusive_running_total,
)
from arpent.operators.skew import broadcast_if_small, join_lookup
from arpent.scratch import materialize

# Group sizes are rounded up to this many significant bits. This wastes under 0.004% of a shard and caps the
# histogram at 32,768 sizes per power of two, regardless of the number of groups.
_SIZE_BITS = 16
# Ranks per page. The page is a join key in the range join between groups and the shard plan.
_PAGE_SIZE = 256


def stored_size(text: ColumnOrName) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one byte for a separator."""
    return F.coalesce(F.octet_length(as_column(text)), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    size: ColumnOrName | None = None,
    group_by: Sequence[str] = ("text",),
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (default: ``stored_size`` of ``text``), ``shard`` and ``slot`` (position within the shard).

    Pass either ``capacity``, to use as few shards as best fit allows, or ``shards``, to get that many shards of
    nearly equal size. Rows with the same ``group_by`` key (null-safe) share a shard, and a group that exceeds the
    capacity gets its own shard. Slots are contiguous, zero-based and assigned in seeded random order.

    Null and negative sizes count as zero. Equal-sized groups are ordered by hash, so the result does not depend
    on partitioning. Rows with the same id and group, including null ids, get adjacent slots.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    spark, unit_weight = docs.sparkSession, F.lit(1)
    size = F.greatest(
        stored_size("text") if size is None else as_column(size).cast("long"), F.lit(0)
    )
    packed_df = pack_rows(docs, size=size, id=id_column, group=F.xxhash64(*group_by))
    packed_df = packed_df.withColumn("draw", F.xxhash64(F.lit(seed), "id", "group"))
    row_sizes_df = materialize(packed_df.select("size", "group", "draw"))

    groups_df = row_sizes_df.groupBy("group").agg(
        F.expr("greatest(sum(size), 1) AS size"), F.count("*").alias("rows")
    )
    shift_sql = f"greatest(length(bin(size)) - {_SIZE_BITS}, 0)"
    rounded_size_sql = f"shiftleft(shiftright(size - 1, {shift_sql}) + 1, {shift_sql})"
    groups_df = materialize(groups_df.withColumn("size", F.expr(rounded_size_sql)))
    size_counts = groups_df.groupBy("size").count().toArrow()
    histogram = dict(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    bins = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_bins(histogram, shards)
    )

    sliced_df = groups_df.withColumn(
        "slice", hash_slice(spark, "group", max(histogram.values(), default=0))
    )
    ranked_df = with_exclusive_running_total(
        sliced_df, ["size"], ["group"], unit_weight
    ).withColumn("page", F.expr(f"before DIV {_PAGE_SIZE}"))
    assignments_df = ranked_df.join(
        _build_shard_ranges(spark, bins), ["size", "page"]
    ).filter("before BETWEEN first AND last")
    assignments_df = materialize(assignments_df.select("group", "shard", "rows"))
    max_shard_rows = (
        assignments_df.groupBy("shard")
        .agg(F.sum("rows").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )
    lookup_df = broadcast_if_small(assignments_df.drop("rows"), sum(histogram.values()))

    def with_shard(df: DataFrame) -> DataFrame:
        return join_lookup(df, lookup_df, ["group"]).withColumn(
            "slice", hash_slice(spark, "draw", max_shard_rows or 0)
        )

    offsets = compute_slice_offsets(with_shard(row_sizes_df), ["shard"], unit_weight)
    numbered_df = with_exclusive_running_total(
        with_shard(packed_df), ["shard"], ["draw", "id"], unit_weight, offsets
    )
    return unpack_rows(numbered_df, size="size", shard="shard", slot="before")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 200_000
) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and ``part``, with one file per part, in slot order.

    An existing ``part`` column is overwritten.
    """
    partitioned_df = sharded_df.withColumn(
        "part", F.expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _build_shard_ranges(spark: SparkSession, bins: list[Bin]) -> DataFrame:
    """Return the range of group ranks (``first`` to ``last``) for each ``size`` and ``shard``, exploded by ``page``."""
    schema = pa.schema(
        {
            "size": pa.int64(),
            "first": pa.int64(),
            "last": pa.int64(),
            "shard": pa.int32(),
        }
    )
    rank_ranges, assigned_counts = [], Counter()
    for shard, size_counts in enumerate(bins):
        for size, count in size_counts.items():
            rank_ranges.append(
                {
                    "size": size,
                    "first": assigned_counts[size],
                    "last": assigned_counts[size] + count - 1,
                    "shard": shard,
                }
            )
            assigned_counts[size] += count
    ranges_df = spark.createDataFrame(pa.Table.from_pylist(rank_ranges, schema))
    return ranges_df.selectExpr(
        "*", f"explode(sequence(first DIV {_PAGE_SIZE}, last DIV {_PAGE_SIZE})) AS page"
    )
