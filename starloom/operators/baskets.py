"""Exact item co-occurrence in baskets, without exploding very large baskets into all their pairs.

The input is a table of ``basket`` and ``item``. In a small basket each item is paired with fewer than
``LARGE_BASKET`` others, which keeps the cost linear. Larger baskets are counted exactly by separate algorithms.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starloom.operators.aggregates import union_tables
from starloom.operators.dedup import top_per_key
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_dense_key
from starloom.scratch import materialize, materialize_with_ids

LARGE_BASKET = 64
TILE_SIZE = 256

# For an item in at most this many large baskets, enumerate subsets of those baskets instead of item pairs.
FEW_BASKETS = 8
WORD_BITS = 64

# Iterations in one query plan reuse the membership shuffles; materializing the ranks then truncates the lineage.
ITERATIONS_PER_PLAN = 5


def memberships(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize the distinct pairs of numeric ``basket`` id and non-null ``item``, with the basket's ``size``."""
    members = (
        rows.select(basket_col, item_col).toDF("basket_id", "item").dropna().distinct()
    )
    sizes = materialize_with_ids(
        members.groupBy("basket_id").agg(count("*").alias("size")), "basket"
    )
    return materialize(
        lookup_join(members, sizes, "basket_id").drop("basket_id"), "memberships"
    )


def count_baskets(members: DataFrame) -> int:
    """Count baskets from their sizes, which avoids a shuffle on basket id."""
    return (
        members.groupBy("size").count().agg(F.sum(expr("count div size"))).first()[0]
        or 0
    )


def find_frequent_pairs(
    members: DataFrame, min_support: int, large_basket: int = LARGE_BASKET
) -> DataFrame:
    """Find pairs ``item < partner`` that co-occur in at least ``min_support`` baskets, counted in ``together``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's ``min_support - 1`` largest
    baskets can be skipped during candidate generation: a frequent pair is still found in the smallest basket it
    shares. The skipped baskets are then probed only for the candidate pairs.

    When large baskets overlap little, most candidates are false positives. Items in few large baskets then skip them
    all and are joined on each subset of ``min_support`` of those baskets instead, where every match is a frequent pair.
    """
    item_counts = (
        members.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    frequent = lookup_join(
        members.filter(col("size") > 1), item_counts, "item", "left_semi"
    )
    small = frequent.filter(col("size") <= large_basket)
    large = frequent.filter(col("size") > large_basket)
    large = _with_basket_count(large)
    if large.isEmpty():
        pairs = _count_baskets_per_pair(small)
    else:
        skipped = top_per_key(
            large, ["item"], [desc("size"), asc("basket")], min_support - 1, "position"
        )
        prefix = materialize(
            lookup_join(large, skipped, ["basket", "item"], "left_anti"), "attending"
        )
        is_low_degree = col("large_baskets") <= FEW_BASKETS
        extra_candidates = []
        subsets = _build_subset_memberships(large.filter(is_low_degree), [min_support])
        if _count_cooccurrences(subsets) < _count_cooccurrences(
            prefix.filter(is_low_degree)
        ):
            low_degree = prefix.filter(is_low_degree)
            prefix = prefix.filter(~is_low_degree)
            extra_candidates = [
                _join_basket_partners(subsets, subsets),
                _join_basket_partners(prefix, low_degree),
            ]
        partial_counts = _count_baskets_per_pair(
            small.unionByName(prefix.select(*small.columns))
        )
        pairs = _recount_candidate_pairs(
            partial_counts,
            extra_candidates,
            lookup_join(large, prefix, ["basket", "item"], "left_anti"),
            large,
        )

    pairs = pairs.filter(col("together") >= min_support)
    for side in ("item", "partner"):
        pairs = lookup_join(pairs, item_counts.toDF(side, f"{side}_baskets"), side)
    return pairs


def count_partners(members: DataFrame, large_basket: int = LARGE_BASKET) -> DataFrame:
    """Count the distinct co-occurring ``partners`` of each item that shares a basket.

    Partners in small baskets are enumerated. Those in large baskets are only counted: by inclusion-exclusion among
    low-degree items (those in few large baskets), and by bitmap union wherever a high-degree item is involved.
    """
    small = members.filter(col("size").between(2, large_basket))
    small_pairs = (
        _join_basket_partners(small, small).select("item", "partner").distinct()
    )
    large = _with_basket_count(members.filter(col("size") > large_basket))
    if large.isEmpty():
        return small_pairs.groupBy("item").agg(count("*").alias("partners"))

    is_low_degree = col("large_baskets") <= FEW_BASKETS
    low_degree = large.filter(is_low_degree)
    high_degree = large.filter(~is_low_degree)
    subsets = _build_subset_memberships(low_degree, range(1, FEW_BASKETS + 1))
    items = large.select("item", "large_baskets").distinct()
    # Probe each pair for a shared large basket from its lower-degree item.
    pair_degrees = lookup_join(
        lookup_join(small_pairs, items, "item", "inner"),
        items.toDF("partner", "partner_baskets"),
        "partner",
        "inner",
    )
    probe_pairs = pair_degrees.filter(
        expr("(large_baskets, item) < (partner_baskets, partner)")
    )
    double_counted = (
        _find_shared_baskets(probe_pairs, large, large, "item", "partner")
        .select("item", "partner")
        .distinct()
    )
    terms = [
        small_pairs.select("item", lit(1)),
        double_counted.select(explode(array("item", "partner")), lit(-1)),
        subsets.select("item", col("size") * (col("chosen") % 2 * 2 - 1)),
        items.select("item", lit(-1)),
    ]
    if not high_degree.isEmpty():
        terms += [
            _compute_union_sizes(high_degree, large),
            _compute_union_sizes(low_degree, high_degree),
        ]
    return (
        union_tables(term.toDF("item", "count") for term in terms)
        .groupBy("item")
        .agg(F.sum("count").alias("partners"))
    )


def page_rank(
    members: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each item's weighted PageRank ``score``, where an edge's weight is the number of shared baskets.

    Edges are never enumerated. Each item sends its contribution to one hub per basket and receives the hub totals,
    which gives the same result at a cost linear in the memberships. To cancel its own contributions, each item
    also has a private hub, weighted by the negative of its basket count.
    """
    shared = members.filter(col("size") > 1)
    degrees = shared.groupBy("item").agg(
        count("*").alias("baskets"), F.sum(col("size") - 1).alias("weight")
    )
    nodes = materialize_with_ids(degrees, "node")
    basket_links = lookup_join(shared, nodes, "item").select(
        "basket", "node", "weight", lit(1)
    )
    correction_links = nodes.select(-1 - col("node"), "node", "weight", -col("baskets"))
    hub_links = materialize(
        basket_links.union(correction_links).toDF("pot", "node", "weight", "receives"),
        "stakes",
    )

    uniform_score = 1 / max(nodes.count(), 1)
    ranks = nodes.select("node", lit(uniform_score).alias("score"))
    total_contribution = F.sum(col("score") / col("weight")).alias("amount")
    score = (
        (1 - damping) * uniform_score + damping * F.sum(col("receives") * col("amount"))
    ).alias("score")
    for iteration in range(1, iterations + 1):
        hub_totals = (
            lookup_join(hub_links, ranks, "node", "inner")
            .groupBy("pot")
            .agg(total_contribution)
        )
        ranks = (
            lookup_join(hub_links, hub_totals, "pot", "inner")
            .groupBy("node")
            .agg(score)
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            ranks = materialize(ranks, "ranks")
    return nodes.join(ranks, "node").select("item", "score")


def _with_basket_count(large: DataFrame) -> DataFrame:
    counts = large.groupBy("item").agg(count("*").alias("large_baskets"))
    return materialize(lookup_join(large, counts, "item"), "large-baskets")


def _tiled_join(left: DataFrame, right: DataFrame, hash_col: str) -> DataFrame:
    """Join on ``basket``, salted into bounded tiles. On both sides, ``size`` must cover the basket's ``right`` rows."""
    num_tiles = ceil(col("size") / TILE_SIZE)
    replicated = left.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    salted = right.withColumn("tile", pmod(xxhash64(hash_col), num_tiles)).drop("size")
    return replicated.join(salted, ["basket", "tile"])


def _join_basket_partners(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each ``left`` row to every other item of ``right`` in the same basket, as ``partner``."""
    partners = right.select("basket", "size", col("item").alias("partner"))
    return _tiled_join(left, partners, "partner").filter(col("item") != col("partner"))


def _count_cooccurrences(members: DataFrame) -> float:
    return (
        members.groupBy("basket")
        .count()
        .agg(F.sum(F.pow("count", 2) - col("count")))
        .first()[0]
        or 0
    )


def _count_baskets_per_pair(members: DataFrame) -> DataFrame:
    pairs = _join_basket_partners(members, members).filter(col("item") < col("partner"))
    return pairs.groupBy("item", "partner").agg(count("*").alias("together"))


def _recount_candidate_pairs(
    partial_counts: DataFrame,
    extra_candidates: Iterable[DataFrame],
    skipped: DataFrame,
    large: DataFrame,
) -> DataFrame:
    """Complete the counts of all candidate pairs by adding the shared baskets that either item skipped."""
    zero_counts = (
        pairs.select(least("item", "partner"), greatest("item", "partner"), lit(0))
        for pairs in extra_candidates
    )
    support = F.sum("together").alias("together")
    candidates = (
        union_tables(
            [
                partial_counts,
                *(pairs.toDF(*partial_counts.columns) for pairs in zero_counts),
            ]
        )
        .groupBy("item", "partner")
        .agg(support)
    )
    pairs = materialize(candidates, "pairs")
    uncounted = union_tables(
        _find_shared_baskets(pairs, skipped, large, *sides)
        for sides in (("item", "partner"), ("partner", "item"))
    )
    recounted = pairs.unionByName(
        uncounted.distinct().select("item", "partner", lit(1).alias("together"))
    )
    return recounted.groupBy("item", "partner").agg(support)


def _find_shared_baskets(
    pairs: DataFrame, probe_members: DataFrame, members: DataFrame, one: str, other: str
) -> DataFrame:
    """For each pair, find the ``probe_members`` baskets of the item in column ``one`` that also contain ``other``."""
    probes = lookup_join(
        pairs.select(one, other),
        probe_members.select("item", "basket").toDF(one, "basket"),
        one,
        "inner",
    )
    return lookup_join(
        probes, members.withColumnRenamed("item", other), ["basket", other], "left_semi"
    )


def _build_subset_memberships(
    low_degree: DataFrame, lengths: Iterable[int]
) -> DataFrame:
    """Materialize memberships in which each ``basket`` is the intersection of a set of ``chosen`` baskets."""
    index_sets = [
        list(indices)
        for length in lengths
        for indices in combinations(range(FEW_BASKETS), length)
    ]
    valid_index_sets = F.filter(
        lit(index_sets).cast("array<array<int>>"),
        lambda indices: array_max(indices) < size("baskets"),
    )
    item_baskets = low_degree.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("baskets")
    )
    subset_key = transform("choice", lambda index: col("baskets")[index]).cast("string")
    members = item_baskets.withColumn("choice", explode(valid_index_sets)).select(
        "item", subset_key.alias("basket"), size("choice")
    )
    sizes = members.groupBy("basket").agg(count("*").alias("size"))
    return materialize(
        lookup_join(members.toDF("item", "basket", "chosen"), sizes, "basket"),
        "subsets",
    )


def _compute_union_sizes(left: DataFrame, right: DataFrame) -> DataFrame:
    """For each ``left`` item, count the distinct ``right`` items across all of its baskets.

    Each basket is a bitmap of ``right`` items in 64-bit words. An item's largest basket, its anchor, contributes only
    its count. The rest are ORed together once per distinct set of baskets, with the anchor's bits masked out.
    """
    bit_positions = with_dense_key(
        _build_item_profiles(right), "number", ["anchor", "stand_in", "item"]
    ).select("item", "number")
    bit_mask = expr(f"shiftleft(1L, int(number % {WORD_BITS}))")
    by_word = lookup_join(right, bit_positions, "item").groupBy(
        "basket", floor(col("number") / WORD_BITS).alias("word")
    )
    bitmaps = materialize(by_word.agg(bit_or(bit_mask).alias("bits")), "bitmaps")
    baskets = bitmaps.groupBy("basket").agg(
        count("*").alias("size"), F.sum(bit_count("bits")).alias("count")
    )

    profiles = _build_item_profiles(left)
    representatives = profiles.filter(col("item") == col("stand_in"))
    non_anchors = lookup_join(
        left.drop("size"), representatives, "item", "inner"
    ).filter(col("basket") != col("anchor"))
    non_anchor_bitmaps = _tiled_join(
        lookup_join(non_anchors, baskets, "basket", "inner"),
        lookup_join(bitmaps, baskets, "basket"),
        "word",
    )
    merged_bitmaps = non_anchor_bitmaps.groupBy("stand_in", "anchor", "word").agg(
        bit_or("bits").alias("bits")
    )
    with_anchor_bits = lookup_join(
        merged_bitmaps,
        bitmaps.toDF("anchor", "word", "anchor_bits"),
        ["anchor", "word"],
    )
    extra_counts = with_anchor_bits.select(
        "stand_in", expr("bit_count(bits & ~coalesce(anchor_bits, 0L))")
    )
    anchor_counts = lookup_join(
        representatives,
        baskets.withColumnRenamed("basket", "anchor"),
        "anchor",
        "inner",
    )
    sizes = (
        anchor_counts.select("stand_in", "count")
        .union(extra_counts)
        .groupBy("stand_in")
        .agg(F.sum("count").alias("count"))
    )
    return lookup_join(profiles, sizes, "stand_in", "inner").select("item", "count")


def _build_item_profiles(large: DataFrame) -> DataFrame:
    """Materialize each item's largest basket (``anchor``) and the representative (``stand_in``) of its basket set.

    Basket sets are compared by a 128-bit fingerprint, because a popular item's basket list is unbounded.
    """
    anchor = F.max(struct("size", "basket"))["basket"]
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2)))
    items = large.groupBy("item").agg(
        anchor.alias("anchor"), fingerprint.alias("fingerprint")
    )
    representatives = items.groupBy("fingerprint").agg(F.min("item").alias("stand_in"))
    return materialize(
        lookup_join(items, representatives, "fingerprint").drop("fingerprint"),
        "profiles",
    )
