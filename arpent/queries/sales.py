"""Sale-level queries: deduplicated prices, repeat sales and local market comparisons."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import comparables, sales
from arpent.operators.cleaning import filter_dated_sales, filter_priced_sales
from arpent.operators.trimming import trim_until_stable
from arpent.schemas import MUTATIONS, STORED_SALES
from arpent.sources.inputs import read_input


def collapse_multi_row_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per sale so that a price repeated across rows is counted once."""
    return sales.collapse_sales(read_input(spark, data_dir, MUTATIONS))


def block_sale_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the upward bias in district prices from multi-flat sales, which repeat the total price on every row."""
    return sales.block_sale_bias(read_input(spark, data_dir, MUTATIONS))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each resale of a flat with its previous sale and compute the holding period and price ratio."""
    return sales.repeat_sale_pairs(read_input(spark, data_dir, MUTATIONS))


def street_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flat's sale price from sales on the same street in the preceding 365 days."""
    return comparables.street_comparables(read_input(spark, data_dir, MUTATIONS))


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price per m² outliers within each local market, which fixed national thresholds miss."""
    return comparables.market_outliers(
        filter_dated_sales(read_input(spark, data_dir, STORED_SALES))
    )


def sale_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's price percentile and ratio to the median within its local market."""
    return comparables.market_position(
        filter_dated_sales(read_input(spark, data_dir, STORED_SALES))
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean price per postal code by iteratively trimming outliers until convergence."""
    return trim_until_stable(
        filter_priced_sales(read_input(spark, data_dir, STORED_SALES))
    )
