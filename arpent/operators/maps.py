"""Price maps on a grid of cells 0.005 degrees wide."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.geo import grid_cell, is_valid_position
from arpent.operators.quantiles import aggregate_with_median
from arpent.scratch import materialize

_CELL_KEYS = ("cell_x", "cell_y")
# Floating-point error in a mean of nine doubles can reach about a tenth of this value.
_MIN_TOLERANCE = 1e-14


def _with_grid_cells(sales: DataFrame) -> DataFrame:
    return sales.where(is_valid_position()).withColumns(
        {"cell_x": grid_cell("longitude"), "cell_y": grid_cell("latitude")}
    )


def build_yearly_price_grid(sales: DataFrame) -> DataFrame:
    """Compute the sale count, distinct parcel count and median price per year and grid cell."""
    parcel_count_sql = "count(DISTINCT id_parcelle) AS nb_parcelles"
    return aggregate_with_median(
        _with_grid_cells(sales), ["snapshot_year", *_CELL_KEYS], parcel_count_sql
    )


def build_price_grid(sales: DataFrame) -> DataFrame:
    """Compute the sale count and median price per grid cell across all years."""
    return aggregate_with_median(_with_grid_cells(sales), _CELL_KEYS)


def smooth_grid(
    cells: DataFrame, tile_size: int = 256, margin: int = 64, tolerance: float = 1e-13
) -> DataFrame:
    """Add ``prix_m2_lisse``, the mean of a cell's median (weighted by sale count) and its neighbours' smoothed prices.

    This defines one linear system over the whole grid. The grid is split into square tiles, each solved with a halo
    of ``margin`` cells whose outer boundary is fixed at the previous prices. Tiles exchange halos until every cell
    converges within the relative ``tolerance``. A cell's influence decays by at least 25% per cell of distance, so
    one or two passes replace hundreds of cluster-wide iterations. Task size is bounded by the tile dimensions.
    """
    if margin < 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"The margin must be positive and the tolerance at least {_MIN_TOLERANCE}."
        )
    smoothed = cells.withColumn("prix_m2_lisse", F.col("prix_m2_median"))
    while True:
        tiled = smoothed
        for axis in ("x", "y"):
            tile_range_sql = f"sequence(floor((cell_{axis} - {margin}) / {tile_size}), floor((cell_{axis} + {margin}) / {tile_size}))"
            tiled = tiled.selectExpr("*", f"explode({tile_range_sql}) AS tile_{axis}")
        solver = _make_tile_solver(tile_size, margin, tolerance / 4)
        solved = tiled.groupBy("tile_x", "tile_y").applyInPandas(
            solver, tiled.schema.toNullable()
        )
        interior_cells = solved.where(
            f"tile_x = floor(cell_x / {tile_size}) AND tile_y = floor(cell_y / {tile_size})"
        )
        smoothed = materialize(interior_cells.drop("tile_x", "tile_y"))
        if _find_unconverged_cells(smoothed, tolerance).isEmpty():
            return smoothed


def _find_unconverged_cells(smoothed: DataFrame, tolerance: float) -> DataFrame:
    """Return cells whose smoothed price differs from their weighted mean by more than the relative ``tolerance``."""
    offsets_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    )
    contributions = smoothed.selectExpr(
        "*", f"inline(array({offsets_sql}))"
    ).selectExpr(
        "cell_x + dx AS cell_x",
        "cell_y + dy AS cell_y",
        "IF(dx = 0 AND dy = 0, prix_m2_lisse, NULL) AS own",
        "IF(dx = 0 AND dy = 0, nb_transactions, 1) AS weight",
        "IF(dx = 0 AND dy = 0, prix_m2_median, prix_m2_lisse) AS price",
    )
    means = contributions.groupBy(*_CELL_KEYS).agg(
        F.expr("max(own) AS own"), F.expr("sum(weight * price) / sum(weight) AS mean")
    )
    return means.where(f"abs(own - mean) > {tolerance} * abs(mean)")


def _make_tile_solver(
    tile_size: int, margin: int, tolerance: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a Jacobi solver for one tile, as a closure that executors can run without importing this package.

    Each iteration reduces the error to at most 8/9 of its previous value.
    """

    def solve_tile(cells: pd.DataFrame) -> pd.DataFrame:
        padded_size = tile_size + 2 * margin
        x = (cells.cell_x - cells.tile_x * tile_size + margin + 1).to_numpy()
        y = (cells.cell_y - cells.tile_y * tile_size + margin + 1).to_numpy()
        is_boundary = np.isin(x, (1, padded_size)) | np.isin(y, (1, padded_size))
        # Empty cells map to a sentinel index whose price is always zero.
        sentinel_index = len(cells)
        index_grid = np.full((padded_size + 2, padded_size + 2), sentinel_index)
        index_grid[x, y] = np.arange(len(cells))
        neighbours = np.stack(
            [
                index_grid[x + dx, y + dy]
                for dx in (-1, 0, 1)
                for dy in (-1, 0, 1)
                if dx or dy
            ]
        )

        sale_counts = cells.nb_transactions.to_numpy()
        medians = cells.prix_m2_median.to_numpy()
        total_weights = sale_counts + (neighbours != sentinel_index).sum(axis=0)
        median_term = medians * (sale_counts / total_weights)
        prices = np.append(cells.prix_m2_lisse.to_numpy(), 0.0)
        unconverged = True
        while unconverged:
            updated = np.where(
                is_boundary,
                prices[:-1],
                median_term + prices[neighbours].sum(axis=0) / total_weights,
            )
            unconverged = (
                np.abs(updated - prices[:-1]) > tolerance * np.abs(updated)
            ).any()
            prices[:-1] = updated
        return cells.assign(prix_m2_lisse=prices[:-1])

    return solve_tile
