"""Baseline levels per location, shrunk towards the department and national levels where sales are sparse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.prices import explode_geo_levels
from arpent.operators.skew import broadcast_if_small, join_lookup
from arpent.scratch import materialize

_ALL_DEPARTMENTS_SQL = (
    "array_append(transform(sequence(0, 99), number -> lpad(number, 2, '0')), NULL)"
)


def build_log_histogram(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Count rows per group and ``step``, the log-scale value rounded to two decimals.

    One percent precision is enough for modelling and reduces a group of any size to a few hundred bins.
    """
    return rows.groupBy(
        *keys, F.expr(f"rint({value_column} * 100) / 100 AS step")
    ).count()


def fit_location_levels(
    rows: DataFrame,
    value_column: str,
    by: Sequence[str] = (),
    quantile: float = 0.5,
    department_weight: float = 1,
    country_weight: float = 0.1,
) -> DataFrame:
    """Estimate a ``level`` for each observed postal code and every department. Department rows have a null ``code_postal``.

    Args:
        rows: Input with ``dept`` and ``code_postal`` columns.
        value_column: The log-scale column to fit.
        by: Grouping columns. Each group is fitted separately.
        quantile: The quantile used as the baseline.
        department_weight: Prior weight, in rows, of the department level in a postal code's estimate.
        country_weight: Prior weight, in rows, of the national level in a department's estimate. Prices vary so much
            between departments that by default the national level is only a fallback for those with no sales.
    """
    quantiles_df = (
        explode_geo_levels(
            build_log_histogram(rows, [*by, "dept", "code_postal"], value_column)
        )
        .groupBy(*by, "niveau", "dept", "code_postal")
        .agg(
            *exprs(
                f"percentile(step, {quantile}D, count) AS typical", "sum(count) AS size"
            )
        )
        .transform(materialize)
    )

    def build_shrinkage_sql(weight: float) -> str:
        return f"coalesce((size * typical + {weight}D * level) / (size + {weight}D), level) AS level"

    national_levels_df = quantiles_df.filter("niveau = 'national'").selectExpr(
        *by, f"explode({_ALL_DEPARTMENTS_SQL}) AS dept", "typical AS level"
    )
    dept_levels_df = join_lookup(
        national_levels_df,
        quantiles_df.filter("niveau = 'dept' AND dept IS NOT NULL"),
        [*by, "dept"],
    )
    dept_levels_df = dept_levels_df.selectExpr(
        *by, "dept", build_shrinkage_sql(country_weight)
    )
    postal_levels_df = join_lookup(
        quantiles_df.filter("niveau = 'postal' AND code_postal IS NOT NULL"),
        dept_levels_df,
        [*by, "dept"],
    )
    postal_levels_df = postal_levels_df.selectExpr(
        *by, "dept", "code_postal", build_shrinkage_sql(department_weight)
    )
    return materialize(
        postal_levels_df.unionByName(dept_levels_df, allowMissingColumns=True)
    )


def with_location_level(
    rows: DataFrame, levels_df: DataFrame, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's postal code level as ``output_column``, falling back to the department level for unseen codes."""
    levels_df = broadcast_if_small(levels_df, levels_df.count())
    postal_levels_df = levels_df.filter("code_postal IS NOT NULL").selectExpr(
        *by, "code_postal", "level AS _code_level"
    )
    dept_levels_df = levels_df.filter("code_postal IS NULL").selectExpr(
        *by, "dept", "level AS _dept_level"
    )
    joined_df = join_lookup(
        join_lookup(rows, postal_levels_df, [*by, "code_postal"]),
        dept_levels_df,
        [*by, "dept"],
    )
    return joined_df.withColumn(
        output_column, F.coalesce("_code_level", "_dept_level")
    ).drop("_code_level", "_dept_level")
