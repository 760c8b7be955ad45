"""Forecast the monthly median price for each postal code.

Most postal codes have only one or two sales a month, so the latest median is mostly noise. The forecast instead
sums three terms in log space: the postal code's baseline over its full history, the local drift from that
baseline over the last year, and the last year's national trend, damped by half and extrapolated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.periods import month_number, split_month_number
from arpent.models.levels import fit_location_levels, with_location_level
from arpent.operators.quantiles import aggregate_with_median

# Drift varies far less between locations than price level does, so it needs stronger shrinkage.
_DRIFT_WEIGHTS = {"department_weight": 30, "country_weight": 30}
_TREND_DAMPING = 0.5
_MAX_MONTHLY_TREND = 0.02


def forecast_prices(sales_df: DataFrame, start: date, months: int) -> DataFrame:
    """Forecast ``prix_prevu`` per postal code and ``month`` number from ``start``, using earlier ``filter_dated_sales`` rows."""
    start_month = start.year * 12 + start.month - 1
    training_df = sales_df.withColumns(
        {"month": month_number(), "log_price": F.ln("prix_m2")}
    ).filter(f"month < {start_month}")
    levels_df = fit_location_levels(training_df, "log_price")

    last_year_df = with_location_level(
        training_df.filter(f"month >= {start_month - 12}"), levels_df, "level"
    ).selectExpr("dept", "code_postal", "month", "log_price - level AS excess")
    drifts_df = fit_location_levels(last_year_df, "excess", **_DRIFT_WEIGHTS)
    slope_sql = f"least(greatest(coalesce(regr_slope(excess, month), 0), -{_MAX_MONTHLY_TREND}), {_MAX_MONTHLY_TREND})"
    # Round the slope so that forecasts are reproducible regardless of floating-point summation order across tasks.
    trend, mean_month = (
        last_year_df.filter("abs(excess) < ln(2)")
        .selectExpr(f"round({slope_sql}, 6)", f"coalesce(avg(month), {start_month})")
        .first()
    )

    postal_levels_df = with_location_level(
        levels_df.filter("code_postal IS NOT NULL"), drifts_df, "drift"
    )
    return postal_levels_df.selectExpr(
        "*", f"explode(sequence({start_month}, {start_month + months - 1})) AS month"
    ).selectExpr(
        "code_postal",
        "month",
        f"exp(level + coalesce(drift, 0) + {_TREND_DAMPING * trend}D * (month - {mean_month}D)) AS prix_prevu",
    )


def backtest_forecast(sales_df: DataFrame, start: date, months: int = 6) -> DataFrame:
    """Return forecasts with actuals (``prix_observe``) and the last known median as a naive baseline (``prix_naif``)."""
    monthly_df = aggregate_with_median(
        sales_df.withColumn("month", month_number()), ["code_postal", "month"]
    )
    naive_df = (
        monthly_df.filter(
            F.col("month") < month_number(F.lit(start.year), F.lit(start.month))
        )
        .groupBy("code_postal")
        .agg(F.expr("max_by(prix_m2_median, month) AS prix_naif"))
    )
    return (
        forecast_prices(sales_df, start, months)
        .join(naive_df, "code_postal")
        .join(
            monthly_df.withColumnRenamed("prix_m2_median", "prix_observe"),
            ["code_postal", "month"],
            "left",
        )
        .withColumns(split_month_number("month"))
        .select(
            "code_postal", "annee", "mois", "prix_prevu", "prix_observe", "prix_naif"
        )
    )
