"""Exact geographic k-nearest-neighbour search that adapts to local density.

A single grid sized to the maximum search distance would compare every pair of buildings in a dense area. Instead,
each position first gets a radius guaranteed to contain enough neighbours, then searches a grid with cells of about
that size. Each search checks a few dozen candidates, in both dense and sparse areas.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.geo import to_cartesian_m, distance_m, is_valid_position, z_order
from arpent.operators.skew import join_lookup
from arpent.rules import DEFAULT_RULES, Rules
from arpent.scratch import materialize

_POSITION_COLUMNS = ("longitude", "latitude")
_AXES = ("x", "y", "z")
_CELL_KEYS = ("level", "cell_x", "cell_y", "cell_z")
# Distances are rounded to millimetres for ranking, so a building just outside the radius can still win a tie.
_TIE_MARGIN_M = 0.002


def get_building_positions(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the most frequent valid position per parcel with a flat; break ties by lowest longitude, then latitude."""
    geocoded = raw.filter(
        (F.col("type_local") == rules.property_type)
        & F.isnotnull("id_parcelle")
        & is_valid_position()
    )
    counts = geocoded.groupBy("id_parcelle", *_POSITION_COLUMNS).count()
    most_frequent = counts.groupBy("id_parcelle").agg(
        F.expr("min(struct(-count, longitude, latitude)) AS position")
    )
    return most_frequent.select(
        "id_parcelle", "position.longitude", "position.latitude"
    )


def find_nearest_buildings(
    buildings: DataFrame, k: int = 5, max_distance_m: float = 500
) -> DataFrame:
    """Find up to ``k`` neighbours per building within ``max_distance_m``, ranked by distance in millimetres, then id."""
    buildings = materialize(buildings)
    # Among buildings at the same position, only the k + 1 lowest ids can be selected as neighbours.
    eligible = buildings.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY longitude, latitude ORDER BY id_parcelle) AS seat",
    ).filter(f"seat <= {k + 1}")
    eligible = materialize(
        _with_search_radius(eligible.withColumns(to_cartesian_m()), k, max_distance_m)
    )

    order_by = "round(distance_m, 3), neighbour"
    # Keep k + 1 candidates per position because self-matches are removed below.
    nearest = (
        _candidates(eligible)
        .filter(F.col("distance_m") <= max_distance_m)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY longitude, latitude ORDER BY {order_by}) AS place",
        )
        .filter(f"place <= {k + 1}")
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, neighbour, distance_m))) AS nearest"
            )
        )
    )
    neighbours_sql = (
        f"slice(filter(nearest, near -> near.neighbour != id_parcelle), 1, {k})"
    )
    return (
        join_lookup(buildings, nearest, _POSITION_COLUMNS, "inner")
        .selectExpr("id_parcelle", f"posexplode({neighbours_sql}) AS (index, near)")
        .selectExpr(
            "id_parcelle", "index + 1 AS rang", "near.neighbour", "near.distance_m"
        )
    )


def _chord_distance_sql(other: str) -> str:
    """Build SQL for the chord distance to the point in struct ``other``. It preserves great-circle distance order."""
    return f"sqrt({' + '.join(f'pow({axis} - {other}.{axis}, 2)' for axis in _AXES)})"


def _with_search_radius(points: DataFrame, k: int, max_distance_m: float) -> DataFrame:
    """Add a search ``radius`` containing ``k`` other points, and the matching grid ``level``.

    Any ``k`` points give an upper bound on the radius. Z-order neighbours are cheap to find and give a tight one.
    """
    partitioned = (
        points.withColumn("curve", z_order())
        .repartitionByRange("curve", *_POSITION_COLUMNS)
        .withColumn("stretch", F.spark_partition_id())
    )
    window_sql = "OVER (PARTITION BY stretch ORDER BY curve, longitude, latitude)"
    neighbour_exprs = {
        f"{func}_{offset}": f"{func}(point, {offset}) {window_sql}"
        for func in ("lag", "lead")
        for offset in range(1, k + 1)
    }
    distances_sql = ", ".join(
        f"least({_chord_distance_sql(name)}, {max_distance_m})"
        for name in neighbour_exprs
    )
    return (
        partitioned.withColumn("point", F.struct(*_AXES))
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in neighbour_exprs.items())
        )
        .selectExpr(
            *points.columns,
            f"sort_array(array({distances_sql}))[{k - 1}] + {_TIE_MARGIN_M} AS radius",
        )
        .selectExpr("*", "int(ceil(log2(2 * radius))) AS level")
    )


def _candidates(points: DataFrame) -> DataFrame:
    """Return the points within each position's radius, including itself, as ``neighbour`` and ``distance_m``.

    Grid cells are cubes of side 2**level metres, so a search overlaps at most two cells per axis.
    """

    def cell_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / pow(2, level))"

    query_points = points.filter("seat = 1").select(
        *_POSITION_COLUMNS, *_AXES, "radius", "level"
    )
    # Safe to collect: there are only about twenty levels between a millimetre and a kilometre.
    levels = [row.level for row in query_points.select("level").distinct().collect()]
    for axis in _AXES:
        cell_range_sql = f"sequence({cell_index_sql(f'{axis} - radius')}, {cell_index_sql(f'{axis} + radius')})"
        query_points = query_points.selectExpr(
            "*", f"explode({cell_range_sql}) AS cell_{axis}"
        )
    indexed_points = points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).selectExpr(
        "level",
        *(f"{cell_index_sql(axis)} AS cell_{axis}" for axis in _AXES),
        "id_parcelle AS neighbour",
        "struct(longitude, latitude, x, y, z) AS other",
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by explode, so it could broadcast a large side.
    return (
        query_points.join(indexed_points.hint("merge"), list(_CELL_KEYS))
        .filter(f"{_chord_distance_sql('other')} <= radius")
        .withColumn(
            "distance_m",
            distance_m(*_POSITION_COLUMNS, "other.longitude", "other.latitude"),
        )
        .select(*_POSITION_COLUMNS, "neighbour", "distance_m")
    )
