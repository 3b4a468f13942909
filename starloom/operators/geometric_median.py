"""Geometric medians of groups of points, with a guaranteed error bound for groups of any size.

Each pass aggregates a group's points into a log-polar grid around the current estimate. The grid has a bounded
number of cells, so Weiszfeld's algorithm on their centroids fits in one task. Replacing points with centroids can
only reduce the total distance, so a lower bound for the cells also holds for the points. An estimate is accepted
once its exact total distance is within tolerance of that bound; the remaining groups get another, finer pass.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    collect_list,
    count,
    flatten,
    floor,
    hypot,
    log,
    pandas_udf,
    percentile_approx,
)

from starloom.errors import JobError
from starloom.operators.aggregates import union_tables
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize
from starloom.session import register_module_by_value

# Maximum relative gap between a total distance and its lower bound, for the points and their grid respectively.
ACCEPTANCE_TOLERANCE = 0.009
SOLVER_TOLERANCE = 0.002
MAX_SOLVER_ITERATIONS = 10_000

# Distances are clamped to at least this fraction of the mean, so that an estimate cannot get stuck on a point.
SMOOTHING = 0.001

# Width of a grid cell in each pass, in radians and in natural logarithms of the distance.
CELL_WIDTHS = (0.1, 0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.002)


def geometric_medians(points: DataFrame) -> DataFrame:
    """Compute the median ``x``, ``y``, its ``total_distance`` and the number of ``points`` for each ``group``.

    Raises ``JobError`` if the error bound cannot be met, for example when no double is close enough to the median.
    """
    axis_medians = (
        percentile_approx(axis, 0.5, 1000).alias(f"at_{axis}") for axis in "xy"
    )
    estimates = materialize(points.groupBy("group").agg(*axis_medians), "guesses")
    has_converged = col("total_distance") <= col("better.lower_bound") * (
        1 + ACCEPTANCE_TOLERANCE
    )
    converged = []
    for cell_width in CELL_WIDTHS:
        evaluated = materialize(
            _evaluate_estimates(points, estimates, cell_width), "medians"
        )
        converged.append(evaluated.filter(has_converged))
        estimates = evaluated.filter(~has_converged).select(
            "group",
            *(
                (col(f"at_{axis}") + col("better")[axis]).alias(f"at_{axis}")
                for axis in "xy"
            ),
        )
        if estimates.isEmpty():
            break
    else:
        raise JobError(
            f"no position of {estimates.count()} groups could be proven, among them {estimates.first().group}"
        )
    coordinates = (col(f"at_{axis}").alias(axis) for axis in "xy")
    return union_tables(converged).select(
        "group", "points", *coordinates, "total_distance"
    )


def _evaluate_estimates(
    points: DataFrame, estimates: DataFrame, cell_width: float
) -> DataFrame:
    """Compute each estimate's exact total distance, an offset to a ``better`` one, and a lower bound on the optimum."""
    register_module_by_value(__name__)
    solve_udf = pandas_udf(_solve_weiszfeld, "x double, y double, lower_bound double")
    estimate_cols = ["group", "at_x", "at_y"]
    dx = col("x") - col("at_x")
    dy = col("y") - col("at_y")
    distance = hypot(dx, dy)
    cells = (
        lookup_join(points, estimates, "group", "inner")
        .groupBy(
            *estimate_cols,
            floor(log(distance) / cell_width),
            floor(atan2(dy, dx) / cell_width),
        )
        .agg(
            count("*").alias("points"),
            F.sum(distance).alias("distance"),
            array(count("*"), avg(dx), avg(dy)).alias("centroid"),
        )
    )
    return cells.groupBy(*estimate_cols).agg(
        F.sum("points").alias("points"),
        F.sum("distance").alias("total_distance"),
        solve_udf(flatten(collect_list("centroid"))).alias("better"),
    )


def _solve_weiszfeld(grids: pd.Series) -> pd.DataFrame:
    """Run smoothed Weiszfeld steps in the complex plane on a batch of grids, each a flat array of (weight, x, y)."""
    num_grids = len(grids)
    cells = np.concatenate(grids.to_list()).reshape(-1, 3)
    grid_ids = np.repeat(np.arange(num_grids), grids.map(len) // 3)
    weight = cells[:, 0]
    position = cells[:, 1] + 1j * cells[:, 2]
    estimate = np.zeros(num_grids, complex)
    lower_bound = np.zeros(num_grids)

    for _ in range(MAX_SOLVER_ITERATIONS):
        starts = np.flatnonzero(np.diff(grid_ids, prepend=-1))
        active_ids = grid_ids[starts]
        lengths = np.diff(starts, append=len(grid_ids))
        offset = position - estimate[grid_ids]
        distance = np.abs(offset)
        total_weight = np.add.reduceat(weight, starts)
        cost = np.add.reduceat(weight * distance, starts)
        distance_floor = np.where(cost > 0, SMOOTHING * cost / total_weight, 1)
        scaled_weight = weight / np.maximum(
            distance, np.repeat(distance_floor, lengths)
        )
        neg_gradient = np.add.reduceat(scaled_weight * offset, starts)

        # The unit direction vectors, centred to sum to zero, give a feasible dual solution and so a lower bound.
        mean_direction = neg_gradient / total_weight
        correction = (
            mean_direction.conj() * np.add.reduceat(weight * offset, starts)
        ).real
        dual = np.add.reduceat(scaled_weight * distance**2, starts) - correction
        lower_bound[active_ids] = np.maximum(
            lower_bound[active_ids], dual / (1 + np.abs(mean_direction))
        )

        is_active = cost > lower_bound[active_ids] * (1 + SOLVER_TOLERANCE)
        if not is_active.any():
            break
        estimate[active_ids] += (
            is_active * neg_gradient / np.add.reduceat(scaled_weight, starts)
        )
        active_mask = np.repeat(is_active, lengths)
        grid_ids = grid_ids[active_mask]
        weight = weight[active_mask]
        position = position[active_mask]
    return pd.DataFrame(
        {"x": estimate.real, "y": estimate.imag, "lower_bound": lower_bound}
    )
