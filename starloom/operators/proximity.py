"""Exact geospatial radius counts and nearest-neighbour search, without a cross join.

Sites are aggregated into a hierarchical grid. For each origin, the search starts from the neighbouring coarse
cells, adds the total of any cell fully inside the radius, and expands only those that cross the radius boundary
or may contain the nearest site. The grid is refined until no cell has too many sites, so the cost of a dense
area scales roughly with its perimeter.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from starloom.functions.geometry import EARTH_RADIUS_KM, cartesian_km, haversine_km
from starloom.operators.aggregates import sum_where
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize

AXES = ("x", "y", "z")
REFINEMENT = 4
MAX_GRID_LEVEL = 10
SITES_PER_CELL = 64

# Safety margin for pruning a cell or counting it in full, far larger than any floating-point error.
MARGIN_KM = 1e-7


def find_nearest_within_radius(
    origins: DataFrame,
    sites: DataFrame,
    radius_km: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return the total ``weight`` within the radius, the nearest ``site`` and its distance in ``km``, per ``origin``.

    ``origins`` has ``origin``, ``lat`` and ``lng``; ``sites`` has ``site``, ``weight``, ``lat`` and ``lng``.
    Origins with no site within the radius are omitted. Ties are broken by the smallest ``site``.
    """
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    cell_width = chord_km + MARGIN_KM
    locations_df = sites.groupBy("lat", "lng").agg(
        F.min("site").alias("site"), F.sum("weight").alias("weight")
    )
    sites = materialize(locations_df.withColumns(cartesian_km("lat", "lng")), "sites")
    depth = _choose_grid_level(sites, cell_width, sites_per_cell)

    neighbour_offsets = array(
        *(struct(*map(lit, offset)) for offset in product((-1, 0, 1), repeat=len(AXES)))
    )
    frontier = (
        origins.withColumns(cartesian_km("lat", "lng"))
        .withColumn(
            "step", explode(neighbour_offsets.cast("array<struct<x:int,y:int,z:int>>"))
        )
        .withColumn(
            "opened",
            struct(
                *(
                    (_grid_cell(cell_width, 0)[axis] + col("step")[axis]).alias(axis)
                    for axis in AXES
                )
            ),
        )
        .withColumns({"is_counted": lit(False), "counted": lit(0)})
        .drop("step")
    )
    for level in range(depth + 1):
        frontier = _expand_frontier(
            frontier, _aggregate_cells(sites, cell_width, level), chord_km
        )

    leaf_sites_df = sites.select(
        _grid_cell(cell_width, depth).alias("opened"),
        "site",
        "weight",
        struct("lat", "lng").alias("position"),
    )
    nearest = F.min(struct("km", "site"))
    return (
        lookup_join(frontier, leaf_sites_df, "opened", "inner")
        .withColumn("km", haversine_km("lat", "lng", "position.lat", "position.lng"))
        .filter(col("km") <= radius_km)
        .groupBy("origin")
        .agg(
            (F.max("counted") + sum_where("weight", ~col("is_counted"))).alias(
                "weight"
            ),
            nearest["site"].alias("site"),
            nearest["km"].alias("km"),
        )
    )


def _grid_cell(cell_width: float, level: int | Column) -> Column:
    """Return a point's grid cell. Scaling by a power of two is exact, so each cell nests in a single parent cell."""
    return struct(
        *(
            floor(col(axis) / cell_width * REFINEMENT**level).alias(axis)
            for axis in AXES
        )
    )


def _choose_grid_level(sites: DataFrame, cell_width: float, sites_per_cell: int) -> int:
    levels_df = sites.withColumn(
        "level", explode(sequence(lit(0), lit(MAX_GRID_LEVEL - 1)))
    )
    dense_cells_df = (
        levels_df.groupBy("level", _grid_cell(cell_width, col("level")))
        .count()
        .filter(col("count") > sites_per_cell)
    )
    return dense_cells_df.agg(coalesce(F.max("level") + 1, lit(0))).first()[0]


def _aggregate_cells(sites: DataFrame, cell_width: float, level: int) -> DataFrame:
    """Compute the weight and bounding box of each ``cell``, keyed by ``opened`` (its parent, or itself at level 0)."""
    return sites.groupBy(
        _grid_cell(cell_width, max(level - 1, 0)).alias("opened"),
        _grid_cell(cell_width, level).alias("cell"),
    ).agg(
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _expand_frontier(
    frontier: DataFrame, cells: DataFrame, chord_km: float
) -> DataFrame:
    """Descend one level, adding the weight of fully contained cells to ``counted`` and keeping cells to expand."""
    axis_gaps = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in AXES
    ]
    min_distance = (
        sqrt(
            sum(
                greatest(low_gap, high_gap, lit(0)) ** 2
                for low_gap, high_gap in axis_gaps
            )
        )
        - MARGIN_KM
    )
    max_distance = (
        sqrt(sum(least(low_gap, high_gap) ** 2 for low_gap, high_gap in axis_gaps))
        + MARGIN_KM
    )
    candidates_df = lookup_join(frontier, cells, "opened", "inner").withColumns(
        {"near": min_distance, "far": max_distance}
    )

    origin_window = Window.partitionBy("origin")
    is_inside = col("far") <= chord_km
    added_weight = when(is_inside & ~col("is_counted"), col("weight")).otherwise(0)
    classified_df = candidates_df.filter(col("near") <= chord_km).withColumns(
        {
            "counted": col("counted") + F.sum(added_weight).over(origin_window),
            "is_counted": col("is_counted") | is_inside,
            "may_be_nearest": col("near") <= F.min("far").over(origin_window),
            "opened": col("cell"),
        }
    )
    return classified_df.filter(col("may_be_nearest") | ~col("is_counted")).select(
        *frontier.columns
    )
