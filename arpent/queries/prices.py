"""Price per m² queries at district, city, postal code and national level."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import prices, rankings
from arpent.operators.cleaning import (
    clean_sales,
    filter_plausible_sales,
    filter_priced_sales,
    with_postal_code_and_dept,
)
from arpent.queries import REPORT_YEAR
from arpent.rules import LYON, MARSEILLE, PARIS
from arpent.schemas import MUTATIONS, STORED_SALES
from arpent.sources.inputs import read_input


def _paris_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_input(spark, data_dir, MUTATIONS))


def _flats(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_postal_code_and_dept(
        filter_plausible_sales(read_input(spark, data_dir, MUTATIONS))
    )


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Paris districts by descending median price in the report year's snapshot and add formatted report lines."""
    sales = _paris_flats(spark, data_dir).filter(f"snapshot_year = {REPORT_YEAR}")
    ranking = rankings.whole_year_ranking(sales, REPORT_YEAR)
    return rankings.with_report_lines(
        ranking.select(
            "rang",
            "code_postal",
            "prix_m2_median",
            "prix_m2_moyen",
            "nb_transactions",
            "surface_moyenne",
        )
    )


def district_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price per m² statistics, sale count and mean area of flats per district and snapshot year."""
    sales = _paris_flats(spark, data_dir).withColumnRenamed("snapshot_year", "annee")
    return prices.compute_district_price_stats(sales, by=["annee"])


def district_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``district_price_stats`` metrics per district and sale month, without warehouse rounding."""
    return prices.compute_district_monthly_stats(_paris_flats(spark, data_dir))


def global_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and mean price per m² of Paris flats per snapshot year, with raw and valid row counts."""
    return prices.compute_global_price_stats(
        read_input(spark, data_dir, MUTATIONS), ["snapshot_year"]
    )


def monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored sales by month, postal code and town without persisting the result."""
    return prices.monthly_summary(
        filter_priced_sales(read_input(spark, data_dir, STORED_SALES))
    )


def city_district_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare district prices in Paris, Lyon and Marseille with each city's median."""
    return prices.compute_city_district_stats(
        _flats(spark, data_dir), [PARIS, LYON, MARSEILLE]
    )


def postal_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price per m² percentiles for flats by postal code and snapshot year."""
    return prices.compute_price_percentiles(
        _flats(spark, data_dir), ["code_postal", "snapshot_year"]
    )


def national_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flat prices to postal code, department and national level, with an exact median at each level."""
    return prices.compute_national_rollup(_flats(spark, data_dir))


def price_by_room_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median price, mean area and market share of flats by room count in each Paris district."""
    return prices.compute_room_count_stats(_paris_flats(spark, data_dir))


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price histogram for each Paris district, using buckets of 1,000 euros per m²."""
    return prices.compute_price_histogram(_paris_flats(spark, data_dir))


def top_postal_codes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 postal codes by median price per department and snapshot year."""
    return rankings.top_codes_per_department(_flats(spark, data_dir))
