"""Time series queries for prices and sales activity."""

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.postal import postal_from_district
from arpent.operators import activity, series, trends
from arpent.operators.cleaning import clean_sales, filter_dated_sales
from arpent.operators.prices import compute_rounded_medians
from arpent.operators.rankings import rank_moves
from arpent.operators.significance import monthly_rank_tests
from arpent.operators.trailing import trailing_year_prices
from arpent.queries import REPORT_YEAR
from arpent.schemas import MUTATIONS, STORED_SALES
from arpent.sources.inputs import read_input

_INDEX_BASE_YEAR = 2019


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_dated_sales(read_input(spark, data_dir, STORED_SALES))


def period_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Paris district's month-over-month price change within the report year from the raw files."""
    sales = filter_dated_sales(clean_sales(read_input(spark, data_dir, MUTATIONS)))
    medians = compute_rounded_medians(sales, ["arrondissement", "annee", "mois"])
    return trends.period_variation(
        medians.withColumn("code_postal", postal_from_district()), REPORT_YEAR
    )


def variation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``period_variation`` rows whose absolute change exceeds 2%, with alert messages."""
    return trends.with_alert_messages(
        trends.variation_alerts(period_variation(spark, data_dir))
    )


def postal_monthly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly median price changes per postal code and flag absolute changes above 2%."""
    return series.monthly_changes(_sales(spark, data_dir))


def sustained_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least three monthly price increases or decreases to distinguish trends from one-off alerts."""
    return series.sustained_moves(_sales(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly price and volume with the same month of the previous year."""
    return series.year_over_year(_sales(spark, data_dir))


def trailing_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and mean price per postal code over a trailing 12-month window."""
    return trailing_year_prices(_sales(spark, data_dir))


def gap_filled_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous monthly series per postal code, forward-filling the median for months without sales."""
    return series.gap_filled_series(_sales(spark, data_dir))


def postal_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postal codes by median price for each year and compute the year-over-year rank change."""
    return rank_moves(_sales(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index per department (base year 2019), adjusted for location and property type mix."""
    return series.mix_adjusted_index(_sales(spark, data_dir), _INDEX_BASE_YEAR)


def seasonal_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each department's sales by calendar month."""
    return activity.compute_seasonal_profile(read_input(spark, data_dir, MUTATIONS))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from sale to warehouse load to show when monthly statistics become reliable."""
    return activity.summarize_load_delays(read_input(spark, data_dir, STORED_SALES))


def price_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each postal code's month-over-month price change for statistical significance (Mann-Whitney U)."""
    return monthly_rank_tests(_sales(spark, data_dir))
