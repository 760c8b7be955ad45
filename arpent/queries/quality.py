"""Data quality metrics and row rejection reasons for the raw data."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import quality
from arpent.schemas import MUTATIONS, STORED_RUNS
from arpent.sources.inputs import read_input


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and valid rows per snapshot year."""
    return quality.row_counts(read_input(spark, data_dir, MUTATIONS), ["snapshot_year"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validity rate, price and area outliers, duplicates and quality gate result per snapshot year."""
    return quality.quality_report(
        read_input(spark, data_dir, MUTATIONS), ["snapshot_year"]
    )


def filter_rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows rejected by each cleaning rule per snapshot year to explain the validity rate."""
    return quality.rejection_funnel(read_input(spark, data_dir, MUTATIONS))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business column per snapshot year: missing count, distinct count and maximum string length."""
    return quality.profile_columns(
        read_input(spark, data_dir, MUTATIONS), ["snapshot_year"]
    )


def quality_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing prices, outliers, out-of-year dates and duplicates per department and snapshot year."""
    return quality.quality_by_department(read_input(spark, data_dir, MUTATIONS))


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate rows with the number of distinct sales in each group."""
    return quality.duplicate_groups(read_input(spark, data_dir, MUTATIONS))


def quality_run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run log by day, flagging missed runs, retries, gate failures and sudden validity rate drops."""
    return quality.run_log_anomalies(read_input(spark, data_dir, STORED_RUNS))
