"""Least-squares fits per group, solved in closed form from aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from arpent.functions.columns import exprs
from arpent.functions.periods import month_number
from arpent.operators.quantiles import aggregate_with_median

# Two regressors are collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
# Squared errors within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def fit_plane(df: DataFrame, keys: Sequence[str], y: str, u: str, v: str) -> DataFrame:
    """Fit ``y = intercept + slope_u * u + slope_v * v`` per group, where ``y``, ``u`` and ``v`` are SQL expressions.

    The ``size`` column holds the group's row count. Groups without a unique solution are omitted.
    """
    moments = (
        df.selectExpr(*keys, f"{y} AS y", f"{u} AS u", f"{v} AS v")
        .groupBy(*keys)
        .agg(
            *exprs(
                "count(*) AS size",
                *(f"avg({name}) AS mean_{name}" for name in "yuv"),
                *(
                    f"covar_pop({a}, {b}) AS {a}{b}"
                    for a, b in ("uu", "vv", "uv", "uy", "vy")
                ),
            )
        )
    )
    return moments.filter(
        f"uu * vv - uv * uv > {_COLLINEARITY_TOLERANCE} * uu * vv"
    ).selectExpr(
        *keys,
        "size",
        "(uy * vv - vy * uv) / (uu * vv - uv * uv) AS slope_u",
        "(vy * uu - uy * uv) / (uu * vv - uv * uv) AS slope_v",
        "mean_y - slope_u * mean_u - slope_v * mean_v AS intercept",
    )


def fit_hedonic_regression(
    sales: DataFrame, valued_on: date, min_sales: int = 30
) -> DataFrame:
    """Regress log price on log area and sale date for each department.

    Returns the price of 50 square metres on ``valued_on``, and the price multipliers per doubling of area and per year.
    """
    fits = fit_plane(
        sales.filter("dept IS NOT NULL AND date_mutation IS NOT NULL"),
        ["dept"],
        y="ln(valeur_fonciere)",
        u="ln(surface_reelle_bati / 50)",
        v=f"datediff(date_mutation, DATE '{valued_on}') / 365.25D",
    )
    return fits.filter(f"size >= {min_sales}").selectExpr(
        "dept",
        "size AS nb_transactions",
        "exp(intercept) AS prix_50m2",
        "pow(2, slope_u) AS doubling_factor",
        "exp(slope_v) AS yearly_factor",
    )


def find_trend_breakpoints(sales: DataFrame, min_months: int = 6) -> DataFrame:
    """Find each department's trend breakpoint and the annual growth factors before and after it.

    Fits a continuous two-segment linear regression to log monthly median prices, weighted by sale count. Each
    segment needs at least ``min_months`` months. Cumulative sums give the normal equations for all candidate
    months at once, avoiding a self-join.
    """
    monthly_medians = aggregate_with_median(
        sales.filter("dept IS NOT NULL"), ["dept", "annee", "mois"]
    )

    def demean_sql(expr: str) -> str:
        return f"{expr} - sum(w * {expr}) OVER (PARTITION BY dept) / sum(w) OVER (PARTITION BY dept)"

    points = (
        monthly_medians.withColumn("month", month_number())
        .withColumnRenamed("nb_transactions", "w")
        .selectExpr(
            "*",
            f"{demean_sql('month')} AS t",
            f"{demean_sql('ln(prix_m2_median)')} AS y",
            "sum(w) OVER (PARTITION BY dept) AS total",
        )
    )
    # For candidate breakpoint k and d = t - k, compute the weighted sums of d, d^2 and d*y before (u) and after (v) k.
    segment_sums = points.selectExpr(
        "*", *_segment_sum_exprs("u", "ASC"), *_segment_sum_exprs("v", "DESC")
    )
    fits = segment_sums.filter(
        f"u_months >= {min_months} AND v_months >= {min_months}"
    ).selectExpr(
        "dept",
        "make_date(annee, mois, 1) AS candidate",
        "(u * uy / uu + v * vy / vv) / (u * u / uu + v * v / vv - total) AS intercept",
        "(uy - u * intercept) / uu AS slope_before",
        "(vy - v * intercept) / vv AS slope_after",
        "slope_before * uy + slope_after * vy AS explained",
    )
    best_fits = fits.selectExpr(
        "*", "max(explained) OVER (PARTITION BY dept) AS most"
    ).filter(f"explained >= most - {_TIE_TOLERANCE}")
    return best_fits.groupBy("dept").agg(
        *exprs(
            "min(candidate) AS turning_month",
            "exp(12 * min_by(slope_before, candidate)) AS factor_before",
            "exp(12 * min_by(slope_after, candidate)) AS factor_after",
        )
    )


def _segment_sum_exprs(prefix: str, sort_order: str) -> list[str]:
    window = f"OVER (PARTITION BY dept ORDER BY month {sort_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return [
        f"count(*) {window} AS {prefix}_months",
        f"sum(w * t) {window} - t * sum(w) {window} AS {prefix}",
        f"sum(w * t * t) {window} - 2 * t * sum(w * t) {window} + t * t * sum(w) {window} AS {prefix}{prefix}",
        f"sum(w * t * y) {window} - t * sum(w * y) {window} AS {prefix}y",
    ]
