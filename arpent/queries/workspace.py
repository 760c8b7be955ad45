"""Scratch directories for the files and tables that queries write."""

from pyspark.sql import SparkSession

from arpent.schemas import CSV_FILES, CSV_LINES
from arpent.scratch import new_scratch_path
from arpent.sources.archive import latest_delivery, restore_files
from arpent.sources.inputs import read_input
from arpent.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def restore_source(
    spark: SparkSession, data_dir: str, latest_of_year: int | None = None
) -> str:
    """Restore all archived CSV files, or only one year's latest delivery, and return their directory."""
    files_df = read_input(spark, data_dir, CSV_FILES)
    if latest_of_year is not None:
        files_df = latest_delivery(files_df, latest_of_year)
    source_dir = new_scratch_path(spark, "source")
    restore_files(files_df, read_input(spark, data_dir, CSV_LINES), source_dir)
    return source_dir
