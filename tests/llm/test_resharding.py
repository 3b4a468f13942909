"""Test that the min-cost flow reaches its known optimum and that resharding round-trips rows exactly."""

from collections import Counter

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from starloom.llm.flow import plan_min_cost_transfers
from starloom.llm.resharding import Shards, reshard, shard_documents, write_hash_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_tuples

ROWS = [(i, generate_text(i % 900, 5 + i % 900 % 20), "a") for i in range(1_200)]


def collect_shard_assignments(shards):
    return (
        shards.read()
        .select("row.doc_id", "row.text", "shard", "slot", "size")
        .toPandas()
        .set_index("doc_id")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 30), max_size=7),
    st.lists(st.integers(0, 50), min_size=1, max_size=7),
)
def test_transfers_minimize_total_and_cross_zone_bytes_moved(sizes, capacities):
    assume(sum(sizes) <= sum(capacities))
    zones = {shard: "ab"[shard % 2] for shard in range(7)}

    transfers = plan_min_cost_transfers(dict(enumerate(sizes)), capacities, zones)

    flows = [
        (src, dst, num_bytes)
        for src, row in transfers.items()
        for dst, num_bytes in row.items()
    ]
    assert [sum(transfers[src].values()) for src in range(len(sizes))] == sizes
    assert all(
        sum(row.get(dst, 0) for row in transfers.values()) <= capacity
        for dst, capacity in enumerate(capacities)
    )
    assert sum(num_bytes for src, dst, num_bytes in flows if src == dst) == sum(
        map(min, sizes, capacities)
    )
    overflow = sum(
        max(sum(sizes[zone::2]) - sum(capacities[zone::2]), 0) for zone in range(2)
    )
    assert (
        sum(num_bytes for src, dst, num_bytes in flows if zones[src] != zones[dst])
        == overflow
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="hold 9 bytes"):
        plan_min_cost_transfers({0: 10}, [4, 5])


@pytest.mark.parametrize("shard_count", [6, 3])
def test_changing_shard_count_moves_near_minimal_data(spark, tmp_path, shard_count):
    old_shards = write_hash_shards(documents(spark, ROWS), 4, f"{tmp_path}/old")
    before = collect_shard_assignments(old_shards)
    after = collect_shard_assignments(
        reshard(old_shards, shard_count, f"{tmp_path}/new")
    )

    capacity = before["size"].sum() / shard_count
    old_sizes = before.groupby("shard")["size"].sum()
    assert after.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [capacity] * shard_count, rel=0.02
    )
    bytes_moved = after["size"][after.shard != before.shard[after.index]].sum()
    assert bytes_moved == pytest.approx(
        old_sizes.sum() - old_sizes[:shard_count].clip(upper=capacity).sum(), rel=0.02
    )
    assert after.groupby("text").shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in after.groupby("shard").slot
    )


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    old_shards = write_hash_shards(documents(spark, ROWS), 4, f"{tmp_path}/old")
    sizes = (
        collect_shard_assignments(old_shards).groupby("shard")["size"].sum().tolist()
    )

    new_shards = reshard(
        old_shards, [sizes[0] // 2, *sizes[1:3], sizes[3] + sizes[0]], f"{tmp_path}/new"
    )

    assert {file.shard for file in set(old_shards.files) - set(new_shards.files)} == {0}
    assert {file.shard for file in set(new_shards.files) - set(old_shards.files)} == {
        0,
        3,
    }


def test_heavily_duplicated_text_does_not_skew_shards(spark, tmp_path):
    rows = ROWS + [(1, generate_text("everywhere", 20), "a")] * 600
    sizes = (
        collect_shard_assignments(
            shard_documents(documents(spark, rows), 8, str(tmp_path))
        )
        .groupby("shard")["size"]
        .sum()
    )
    assert sizes.tolist() == pytest.approx([sizes.sum() / 8] * 8, rel=0.03)


def test_edge_case_rows_round_trip_via_manifest(spark, tmp_path):
    shard_documents(documents(spark, EDGE_CASE_ROWS), 16, f"{tmp_path}/odd rows")
    stored_df = Shards.open(spark, f"{tmp_path}/odd rows").read()

    expected = [(*row, len((row[1] or "").encode()) + 1) for row in EDGE_CASE_ROWS]
    assert Counter(
        collect_tuples(stored_df.select("row.doc_id", "row.text", "row.source", "size"))
    ) == Counter(expected)
    assert_extra_columns_preserved(stored_df.select("row.*"))


def test_empty_input(spark, tmp_path):
    assert shard_documents(documents(spark, []), 4, str(tmp_path)).read().count() == 0
