"""Test spatial operators against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from starloom.errors import JobError
from starloom.mining.queries import zip_robust_position
from starloom.operators import kmeans
from starloom.operators.geometric_median import geometric_medians
from starloom.operators.proximity import find_nearest_within_radius
from starloom.sources.tables import read_table
from tests.support import table, collect_tuples


def generate_points(rng, centre, std_dev, count):
    return (np.array(centre) + rng.normal(0, std_dev, (count, 2))).tolist()


def great_circle_km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = np.radians(a), np.radians(b)
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def total_distance(points, centres):
    offsets = np.array(points) - np.array(centres)[..., None, :]
    return np.linalg.norm(offsets, axis=-1).sum(axis=-1)


def reference_min_total_distance(points):
    """Estimate the minimum total distance by coarse-to-fine grid search, starting from the best input point."""
    candidates = np.array(points)
    grid_offsets = np.ptp(points) * np.mgrid[-1:1:9j, -1:1:9j].reshape(2, -1).T
    for _ in range(50):
        best = candidates[total_distance(points, candidates).argmin()]
        candidates = best + grid_offsets
        grid_offsets = grid_offsets * 0.7
    return total_distance(points, best)


@pytest.mark.parametrize(
    "sites_per_cell", [8, 1_000], ids=["refined grid", "coarse grid"]
)
def test_radius_search_handles_dense_areas_date_line_and_pole(spark, sites_per_cell):
    rng = np.random.default_rng(5)

    def generate_coordinates(count):
        regions = [
            ((-23.5, -46.6), 0.02),
            ((-23.5, -46.6), 0.5),
            ((0, 180), 0.3),
            ((89.8, 0), (0.05, 100)),
        ]
        return [
            point
            for centre, std_dev in regions
            for point in generate_points(rng, centre, std_dev, count)
        ]

    site_coords = generate_coordinates(30)
    sites = [
        (i, 1 + i % 3, *point) for i, point in enumerate(site_coords + site_coords[:5])
    ]
    origins = [
        (i, *point)
        for i, point in enumerate(
            generate_coordinates(20) + site_coords[:5] + [[40.0, 40.0]]
        )
    ]

    nearest_df = find_nearest_within_radius(
        table(spark, "origin int, lat double, lng double", origins),
        table(spark, "site int, weight bigint, lat double, lng double", sites),
        50,
        sites_per_cell,
    )

    expected = []
    for origin, *position in origins:
        distances = [
            (great_circle_km(position, point), site, weight)
            for site, weight, *point in sites
        ]
        if in_radius := sorted(entry for entry in distances if entry[0] <= 50):
            km, site, _ = in_radius[0]
            expected.append(
                (
                    origin,
                    sum(weight for *_, weight in in_radius),
                    site,
                    pytest.approx(km, abs=0, rel=1e-9),
                )
            )
    assert collect_tuples(nearest_df) == expected


def test_geometric_medians_are_within_one_percent_of_optimum(spark):
    rng = np.random.default_rng(6)
    groups = {
        "one point": [[0.1, 0.7]],
        "one point repeated": [[0.1, 0.7]] * 3,
        "two points": [[0.0, 1.0], [1.0, 0.0]],
        "triangle": [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]],
        "on a line": [[float(step), -2.0 * step] for step in range(10)],
        "optimum on a repeated point": [[5.0, 5.0]] * 9
        + [[0.0, 4.0]] * 5
        + [[4.0, 0.0]] * 5,
        "two equal towns": generate_points(rng, (0, 10), 1e-4, 50)
        + generate_points(rng, (10, 0), 1e-4, 50),
        "flipped coordinates": generate_points(rng, (-23.5, -46.6), 0.01, 300)
        + [[23.5, 46.6], [0.0, 0.0]],
        "minute": generate_points(rng, (-23.5, -46.6), 1e-9, 20),
    } | {
        f"random {size}": generate_points(rng, (0, 0), (1, 0.2), size)
        for size in range(3, 12)
    }
    points = table(
        spark,
        "group string, x double, y double",
        ((name, *xy) for name in groups for xy in groups[name]),
    )

    medians = {name: rest for name, *rest in collect_tuples(geometric_medians(points))}

    assert medians.keys() == groups.keys()
    assert medians["one point repeated"] == [3, 0.1, 0.7, 0.0]
    assert medians["flipped coordinates"][1:3] == pytest.approx(
        [-23.5, -46.6], abs=0.01
    )
    for name, (count, x, y, distance) in medians.items():
        assert count == len(groups[name])
        assert distance == pytest.approx(total_distance(groups[name], (x, y)))
        assert distance <= 1.01 * reference_min_total_distance(groups[name]), name


def test_geometric_median_raises_when_tolerance_cannot_be_verified(spark):
    next_up = np.nextafter(1.0, 2.0).item()
    points = table(
        spark,
        "group string, x double, y double",
        [("z", 1.0, 1.0), ("z", next_up, 1.0), ("z", 1.0, next_up)],
    )
    with pytest.raises(JobError, match="could be proven, among them z"):
        geometric_medians(points)


def test_every_zip_with_points_gets_a_robust_position(spark, sample_dir):
    points_by_zip = defaultdict(list)
    for zip_code, lat, lng, *_ in collect_tuples(
        read_table(spark, sample_dir, "raw_geo")
    ):
        if None not in (zip_code, lat, lng):
            points_by_zip[zip_code].append([lat, lng])

    positions = collect_tuples(zip_robust_position(spark, sample_dir))

    assert [position[:2] for position in positions] == [
        (zip_code, len(points)) for zip_code, points in points_by_zip.items()
    ]
    for zip_code, _, lat, lng, distance in positions:
        assert distance == pytest.approx(
            total_distance(points_by_zip[zip_code], (lat, lng))
        )
        assert distance <= 1.01 * reference_min_total_distance(points_by_zip[zip_code])


def test_kmeans_uses_weights_breaks_ties_by_lowest_index_and_keeps_empty_clusters(
    spark,
):
    points = table(
        spark,
        "x double, y double, weight bigint",
        [(0.0, 0.0, 3), (4.0, 0.0, 1), (8.0, 0.0, 1)],
    )
    centroids = kmeans.fit_centroids(
        points, [(0.0, 0.0), (8.0, 0.0), (99.0, 99.0)], iterations=10
    )
    assert centroids == [(1.0, 0.0), (8.0, 0.0), (99.0, 99.0)]
