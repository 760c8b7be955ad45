"""Queries for cleaned sales and for inspecting each cleaning rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.operators import cleaning
from arpent.operators.addresses import count_postal_code_variants
from arpent.schemas import (
    MUTATIONS,
    MUTATIONS_REISSUED,
    SALE_COLUMNS,
    STORED_SALES,
    TableSpec,
)
from arpent.sources.inputs import read_input


def _raw_sales(
    spark: SparkSession, data_dir: str, spec: TableSpec = MUTATIONS
) -> DataFrame:
    return read_input(spark, data_dir, spec).select(
        "id_mutation", "snapshot_year", *SALE_COLUMNS
    )


def clean_paris_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid Paris apartment sales for all years, with their district and price per square metre."""
    return cleaning.clean_sales(_raw_sales(spark, data_dir))


def normalize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw postal code variant with its zero-padded form, integer value and Paris district."""
    return count_postal_code_variants(_raw_sales(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned sales from the original and reissued files, labelled by ``edition``."""
    return cleaning.union_batches(
        cleaning.clean_sales(_raw_sales(spark, data_dir, spec)).withColumn(
            "edition", F.lit(label)
        )
        for label, spec in (("first", MUTATIONS), ("reissued", MUTATIONS_REISSUED))
    )


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that are standard apartment sales."""
    return cleaning.filter_category(_raw_sales(spark, data_dir))


def filter_postal_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose zero-padded postal code has the Paris prefix."""
    return cleaning.filter_postal_prefix(_raw_sales(spark, data_dir))


def filter_postal_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows in one of the 20 Paris districts."""
    return cleaning.filter_postal_range(_raw_sales(spark, data_dir))


def filter_surface_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose built area is within the valid range."""
    return cleaning.filter_surface_range(_raw_sales(spark, data_dir))


def filter_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a finite price above the minimum threshold."""
    return cleaning.filter_min_price(_raw_sales(spark, data_dir))


def filter_positive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sales with a positive price and area, which are those included in the monthly summary."""
    return cleaning.filter_positive_measures(read_input(spark, data_dir, STORED_SALES))
