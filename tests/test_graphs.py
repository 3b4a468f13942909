"""Test basket and graph operators against brute-force results, including the code paths for very large groups."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from starloom.operators import baskets
from starloom.operators.components import connected_components
from tests.events import event_log
from tests.support import table, collect_tuples

_generator = random.Random(3)
BASKETS = [
    _generator.sample(range(60), size)
    for size in [1, 2, 3, 4] * 15 + [9, 12, 20, 30, 30]
]
BASKETS += [list(range(55, 70)), list(range(60, 75)), list(range(62, 80)), [99]]
LINKS = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(BASKETS)
        for item in [*basket, basket[0], None]
    ]
    return baskets.memberships(
        table(spark, "number int, product int", rows), "number", "product"
    )


@pytest.fixture(
    params=[(4, 8), (3, 2), (100, 8)],
    ids=["in few large baskets", "in many", "all baskets small"],
)
def large_basket(request, monkeypatch):
    monkeypatch.setattr(baskets, "TILE_SIZE", 8)
    monkeypatch.setattr(baskets, "FEW_BASKETS", request.param[1])
    return request.param[0]


def make_grid_baskets(grid_size):
    """Build one basket per grid row, column and diagonal. Item -1 co-occurs with cell 0; item -2 is in 12 baskets."""
    items_by_basket = defaultdict(list)
    for cell in range(grid_size * grid_size):
        row, column = divmod(cell, grid_size)
        for basket_id in (
            row,
            grid_size + column,
            2 * grid_size + (row + column) % grid_size,
        ):
            items_by_basket[basket_id] += [cell, -1] if cell == 0 else [cell]
    return [
        items + [-2] * (basket_id % grid_size < 4)
        for basket_id, items in items_by_basket.items()
    ]


def build_memberships(spark, basket_items):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(basket_items)
        for item in basket
    ]
    return baskets.memberships(
        table(spark, "number int, product int", rows), "number", "product"
    )


def test_frequent_pairs(members, large_basket):
    counts = Counter(item for basket in BASKETS for item in basket)
    expected = sorted(
        (a, b, support, counts[a], counts[b])
        for (a, b), support in LINKS.items()
        if a < b and support >= 3
    )
    pairs = baskets.find_frequent_pairs(members, 3, large_basket)
    assert (
        collect_tuples(
            pairs, "item", "partner", "together", "item_baskets", "partner_baskets"
        )
        == expected
    )


def test_partner_counts(members, large_basket):
    assert dict(
        collect_tuples(baskets.count_partners(members, large_basket))
    ) == Counter(item for item, _ in LINKS)


def test_large_baskets_with_sparse_overlap_give_exact_results_with_linear_shuffle(
    spark, tmp_path
):
    rows_shuffled = []
    for grid_size in (30, 60):
        members = build_memberships(spark, make_grid_baskets(grid_size))
        with event_log(spark, tmp_path) as log:
            pairs = collect_tuples(
                baskets.find_frequent_pairs(members, 3, large_basket=8),
                "item",
                "partner",
                "together",
            )
            partner_counts = dict(
                collect_tuples(baskets.count_partners(members, large_basket=8))
            )
        rows_shuffled.append(log.rows_shuffled)

        pair_counts = Counter(
            pair
            for basket in make_grid_baskets(grid_size)
            for pair in permutations(basket, 2)
        )
        assert pairs == sorted(
            (a, b, support)
            for (a, b), support in pair_counts.items()
            if a < b and support >= 3
        )
        assert partner_counts == Counter(item for item, _ in pair_counts)
    assert rows_shuffled[1] < 4.2 * rows_shuffled[0]


def test_page_rank(members):
    out_weights = Counter()
    for (item, _), edge_weight in LINKS.items():
        out_weights[item] += edge_weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        previous_scores = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (item, partner), edge_weight in LINKS.items():
            scores[partner] += (
                0.85 * previous_scores[item] * edge_weight / out_weights[item]
            )
    assert dict(
        collect_tuples(baskets.page_rank(members, iterations=3))
    ) == pytest.approx(scores, rel=1e-10)


def test_very_large_baskets_avoid_pair_explosion(spark):
    size = 50_000
    basket_ids = array(lit(-1), lit(-2), floor(col("id") / 2))
    memberships_df = baskets.memberships(
        spark.range(size).withColumn("number", explode(basket_ids)), "number", "id"
    )

    assert collect_tuples(
        baskets.count_partners(memberships_df).groupBy("partners").count()
    ) == [(size - 1, size)]
    assert collect_tuples(
        baskets.find_frequent_pairs(memberships_df, 3).groupBy("together").count()
    ) == [(3, size // 2)]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(100), 100)
    star = [(150, leaf) for leaf in range(100, 200)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges = table(
        spark, "a int, b int", [*pairwise(chain), *star, *cycle, (300, 300), (None, 0)]
    )

    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(edges), "node", "component"
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(100)),
        list(range(100, 200)),
        [200, 201, 202],
    ]
