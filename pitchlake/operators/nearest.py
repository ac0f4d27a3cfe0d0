"""Exact k-nearest-neighbour join on a sphere, for when both sides are too large to broadcast.

Sites are indexed in hierarchical grids, each eight times finer than the last. The search for a point starts
with the whole globe and prunes cells at each level: once a set of cells contains ``k`` sites, any cell whose
minimum distance exceeds their maximum distance is discarded. The cost per point therefore scales with the
number of grid levels rather than the number of sites, even when site density is skewed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.geo import EARTH_RADIUS_KM, haversine_distance, unit_vector
from pitchlake.functions.numbers import all_finite
from pitchlake.operators.partitioning import repartition_by_key
from pitchlake.sources.scratch import materialize_with_metrics

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]

# A grid of b bits splits each axis into 2**b intervals: cells are 800 km wide at 4 bits and 0.1 mm at 37.
# Each group of grids costs one scan of the sites and is built only while some cell still exceeds capacity.
_BITS_PER_GRID = 3
_GRID_GROUPS = ((4, 7, 10), (13, 16, 19), (22, 25, 28), (31, 34, 37))
_MAX_BROADCAST_CELLS = 200_000

# Keeps cells that exceed the bound only by floating-point error. In earth radii; about 6 microns.
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Grid:
    bits: int
    cells: DataFrame


def nearest_k(
    points: DataFrame,
    sites: DataFrame,
    point_id_col: str,
    site_id_col: str,
    k: int,
    *,
    cell_capacity: int = 128,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, with no distance limit.

    Both DataFrames need a unique id and ``lat`` and ``long`` in degrees; rows without finite coordinates are
    dropped. The result has ``point_id_col``, ``rank`` (from 1, ties broken by ``site_id_col``), ``distance_km``
    and the sites' non-coordinate columns. ``cell_capacity`` is the site count at which cells stop being
    subdivided, and affects only performance.
    """
    passthrough_cols = [name for name in sites.columns if name not in ("lat", "long")]
    sites = _prune_colocated_sites(
        sites.filter(all_finite("lat", "long")), site_id_col, k
    )
    sites = sites.withColumns(dict(zip(_AXES, unit_vector("lat", "long"))))
    grids = _build_grids(sites, cell_capacity)

    octants = ", ".join(
        f"struct({x}L, {y}L, {z}L)" for x, y, z in product((0, 1), repeat=3)
    )
    frontier = (
        repartition_by_key(points.filter(all_finite("lat", "long")), point_id_col)
        .selectExpr(point_id_col, "lat AS point_lat", "long AS point_long")
        .withColumns(dict(zip(_AXES, unit_vector("point_lat", "point_long"))))
        .selectExpr("*", f"inline(array({octants})) AS ({', '.join(_CELL_COLUMNS)})")
    )
    for grid in grids:
        frontier = _refine_frontier(frontier, grid, point_id_col, k)

    indexed_sites = sites.selectExpr(
        *passthrough_cols, "lat", "long", *_cell_sql(grids[-1].bits)
    )
    distance = haversine_distance(
        "point_lat", "point_long", "lat", "long", EARTH_RADIUS_KM
    )
    distance_window = Window.partitionBy(point_id_col).orderBy(
        "distance_km", site_id_col
    )
    return (
        frontier.join(indexed_sites, _CELL_COLUMNS)
        .select(point_id_col, distance.alias("distance_km"), *passthrough_cols)
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(f"rank <= {k}")
    )


def _prune_colocated_sites(sites: DataFrame, site_id_col: str, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per location. Colocated sites always tie on distance, so the rest can never match."""
    location_window = Window.partitionBy("lat", "long").orderBy(site_id_col)
    return (
        sites.withColumn("_place", F.row_number().over(location_window))
        .filter(f"_place <= {k}")
        .drop("_place")
    )


def _cell_sql(bits: int | str) -> list[str]:
    # The factor is just under 0.5 so that a coordinate of exactly 1 still falls inside the grid.
    return [
        f"floor(({axis} + 1) * 0.499D * shiftleft(1L, {bits})) AS cell_{axis}"
        for axis in _AXES
    ]


def _build_grids(sites: DataFrame, cell_capacity: int) -> list[_Grid]:
    """Build grids of increasing resolution, with a site count and bounding box for each non-empty cell."""
    bbox_exprs = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    grids = []
    for group in _GRID_GROUPS:
        cells, metrics = materialize_with_metrics(
            sites.selectExpr(*_AXES, f"explode(array{group}) AS bits")
            .selectExpr("*", *_cell_sql("bits"))
            .groupBy("bits", *_CELL_COLUMNS)
            .agg(F.expr("count(*) AS sites"), *bbox_exprs),
            *(F.expr(f"count_if(bits = {bits}) AS cells_{bits}") for bits in group),
            F.expr(f"max(if(sites > {cell_capacity}, bits, 0)) AS finest_crowded"),
        )
        for bits in group:
            grid = cells.filter(f"bits = {bits}")
            can_broadcast = metrics[f"cells_{bits}"] <= _MAX_BROADCAST_CELLS
            grids.append(_Grid(bits, F.broadcast(grid) if can_broadcast else grid))
            if bits > (metrics["finest_crowded"] or 0):
                return grids
    return grids


def _refine_frontier(
    frontier: DataFrame, grid: _Grid, point_id_col: str, k: int
) -> DataFrame:
    """Replace each point's candidate cells with the child cells that may contain one of its ``k`` nearest sites."""
    children = grid.cells.selectExpr(
        f"* EXCEPT ({', '.join(_CELL_COLUMNS)})",
        *(f"{name} AS child_{name}" for name in _CELL_COLUMNS),
        *(f"shiftright({name}, {_BITS_PER_GRID}) AS {name}" for name in _CELL_COLUMNS),
    )
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    point_cols = [name for name in frontier.columns if name not in _CELL_COLUMNS]
    return (
        frontier.join(children, _CELL_COLUMNS)
        .selectExpr(
            *point_cols,
            *(f"child_{name} AS {name}" for name in _CELL_COLUMNS),
            "sites",
            f"sqrt({min_dist_sq}) AS near",
            f"sqrt({max_dist_sq}) AS far",
        )
        .selectExpr(
            "*",
            f"sum(sites) OVER (PARTITION BY {point_id_col} ORDER BY far) AS sites_within",
        )
        .selectExpr(
            "*",
            f"min(if(sites_within >= {k}, far, NULL)) OVER (PARTITION BY {point_id_col}) AS bound",
        )
        .filter(f"bound IS NULL OR near <= bound + {_DISTANCE_TOLERANCE}")
        .select(*point_cols, *_CELL_COLUMNS)
    )
