"""Geospatial queries: price maps, nearest neighbours, parcels and addresses."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import addresses, maps, parcels, streets
from arpent.operators.cleaning import filter_plausible_sales
from arpent.operators.neighbours import get_building_positions, find_nearest_buildings
from arpent.schemas import MUTATIONS, STORED_SALES
from arpent.sources.inputs import read_input


def price_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate apartment prices by year on a fine geographic grid."""
    return maps.build_yearly_price_grid(
        filter_plausible_sales(read_input(spark, data_dir, MUTATIONS))
    )


def smooth_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price grid across all years, smoothing sparse cells with data from neighbouring cells."""
    return maps.smooth_grid(
        maps.build_price_grid(
            filter_plausible_sales(read_input(spark, data_dir, MUTATIONS))
        )
    )


def nearest_sold_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among buildings with an apartment sale, find each one's five nearest neighbours within 500 metres."""
    return find_nearest_buildings(
        get_building_positions(read_input(spark, data_dir, MUTATIONS))
    )


def linked_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify estates and land assemblies as connected components of parcels sold together."""
    return parcels.group_linked_parcels(read_input(spark, data_dir, MUTATIONS))


def repair_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a replacement for each missing or invalid postal code, based on the town code in the parcel ID."""
    return addresses.propose_postal_codes(read_input(spark, data_dir, MUTATIONS))


def unify_town_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map town name variants to a canonical name, so the monthly summary does not split a town across groups."""
    return addresses.standardize_town_names(read_input(spark, data_dir, STORED_SALES))


def match_street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map abbreviated and misspelled street names to a canonical name within each postal code."""
    return streets.match_streets(read_input(spark, data_dir, MUTATIONS))
