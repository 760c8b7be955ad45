"""Geospatial expressions for longitude and latitude in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
CELLS_PER_DEGREE = 200


def is_valid_position(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> Column:
    """Check that the coordinates are in range and are not (0, 0), the placeholder for a missing location."""
    abs_lon = F.abs(longitude)
    abs_lat = F.abs(latitude)
    return (abs_lon <= 180) & (abs_lat <= 90) & (abs_lon + abs_lat > 0)


def grid_cell(degrees: ColumnOrName) -> Column:
    """Return the grid cell index for a longitude or latitude."""
    return F.floor(as_column(degrees) * CELLS_PER_DEGREE).cast("int")


def distance_m(
    longitude_a: ColumnOrName,
    latitude_a: ColumnOrName,
    longitude_b: ColumnOrName,
    latitude_b: ColumnOrName,
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    half_chord = F.sqrt(
        haversine(latitude_a, latitude_b)
        + cos_product * haversine(longitude_a, longitude_b)
    )
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def to_cartesian_m(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous at the antimeridian and poles."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def z_order(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> Column:
    """Compute the Z-order (Morton) code of a position. Nearby positions tend to have similar codes."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        quantized = F.floor((as_column(degrees) + 180) * ((2**31 - 1) / 360))
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(longitude) * 2 + spread_bits(latitude)
