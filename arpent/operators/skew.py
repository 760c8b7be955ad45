"""Size checks and join helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.arpent.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
MAX_BROADCAST_ROWS = 500_000
# Assumed size of a narrow row, used to convert row limits to byte limits.
_BYTES_PER_ROW = 64


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size for a plain scan). Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimated_tasks(df: DataFrame) -> int:
    """Estimate how many full-size tasks ``df`` needs from optimizer statistics. Does not trigger a job."""
    return estimated_bytes(df) // (max_group_rows(df.sparkSession) * _BYTES_PER_ROW)


def large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``_size`` of groups too large for one task. Only partial counts are shuffled."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS _size"))
        .filter(f"_size > {max_group_rows(df.sparkSession)}")
    )


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any group is too large for one task. Triggers a job unless ``df`` is estimated to fit in one."""
    return estimated_tasks(df) > 0 and not large_groups(df, keys).isEmpty()


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``row_count`` is within the limit; otherwise leave it to shuffle."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if row count and string/binary size allow. Scans ``df``, so it should be cheap to reread."""
    length_exprs = (
        f"zeroifnull(octet_length(`{name}`))"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    total_bytes_expr = f"zeroifnull(sum({' + '.join(['0L', *length_exprs])}))"
    return broadcast_if_small(
        df,
        df.selectExpr(f"count(*) + {total_bytes_expr} div {_BYTES_PER_ROW}").first()[0],
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small.

    Adaptive query execution (AQE) would only choose a broadcast join after shuffling the other side.
    """
    return broadcast_if_measured_small(materialize(df))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    AQE broadcasts the lookup if it is small, and otherwise splits the skewed partition across tasks. Skew join
    optimization requires a dedicated shuffle on both sides, which a plain join to an aggregate grouped by the
    same keys lacks. The null-safe condition forces those shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
