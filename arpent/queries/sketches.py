"""Approximate queries with known error bounds, for use when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.postal import department
from arpent.operators import sketches
from arpent.operators.cleaning import (
    filter_dated_sales,
    filter_plausible_sales,
    with_postal_code_and_dept,
)
from arpent.queries.workspace import new_warehouse
from arpent.schemas import MUTATIONS, PRICE_SKETCHES, STORED_SALES
from arpent.sources.inputs import read_input


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flat price quantiles per department and nationally in one pass, with at most 0.1% rank error."""
    return sketches.approx_price_quantiles(
        with_postal_code_and_dept(
            filter_plausible_sales(read_input(spark, data_dir, MUTATIONS))
        )
    )


def approx_distinct_sales_and_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale and parcel counts per department and nationally."""
    return sketches.approx_distinct_counts(
        with_postal_code_and_dept(read_input(spark, data_dir, MUTATIONS))
    )


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets that account for at least 0.1% of rows (heavy hitters)."""
    return sketches.busiest_streets(read_input(spark, data_dir, MUTATIONS))


def merge_monthly_price_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store price sketches per postal code and month, then merge them to estimate yearly department medians."""
    table = new_warehouse(spark).table(PRICE_SKETCHES)
    table.replace(
        sketches.monthly_price_sketches(
            filter_dated_sales(read_input(spark, data_dir, STORED_SALES))
        )
    )
    return sketches.merge_price_sketches(
        table.read().withColumn("dept", department()), ["dept", "annee"]
    )
