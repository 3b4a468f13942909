"""Find near-duplicate vectors using sorted random projection passes (Charikar, STOC 2002).

Each pass builds a signature from the signs of 64 random projections, sorts the vectors by signature, and compares
each with a window of its successors. Verified pairs from all passes are merged into connected components. Enough
passes run for a pair at the threshold to share a signature prefix in one of them. A run of equal prefixes longer
than the window is compared in full, in tiles, so neither dataset size nor skew reduces recall.

The passes sort one-byte quantized codes, which are enough to accept or reject nearly every pair. Only the
unresolved rows are sorted again with their full vectors and compared in double precision.

A window covers only part of a large cluster, so links are then counted exactly within each component. Core vectors,
those within half the threshold angle of the component's centroid, all link to each other and are counted without
comparison. Only non-core vectors are compared with the rest of their component, tile by tile. Pairs are never
materialized as rows.
"""

from dataclasses import dataclass
from functools import partial
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    hypot,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.functions import null_to_false
from starloom.llm import arrays, vector_codes
from starloom.llm.documents import get_column_type
from starloom.llm.linking import EDGE_SCHEMA, build_spanning_edges
from starloom.operators.aggregates import union_tables
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_dense_key
from starloom.scratch import materialize, materialize_with_ids, stores_only_its_result

ORDER = ("pass", "length", "bits", "node")
RUN = ["pass", "length", "prefix"]
PASSES_PER_JOB = 6
WINDOWS_PER_STRETCH = 8
TILE_VECTORS = 1024
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ProjectionConfig:
    """Search settings: minimum cosine similarity, window size, and target recall for pairs at the threshold."""

    threshold: float = 0.9
    window: int = 256
    recall: float = 0.995
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and the window must be positive"
            )

    def prefix_bits(self, vector_count: int) -> int:
        """Return the prefix length at which each bucket of uniformly distributed vectors fits in one window."""
        return ceil(log2(max(vector_count / self.window, 1)))

    def passes(self, vector_count: int) -> int:
        """Return the number of passes needed to reach the target recall.

        A pair is compared in every pass in which it shares a prefix, however many other vectors also share it.
        """
        if vector_count <= self.window:
            return 1
        collision_probability = (1 - acos(self.threshold) / pi) ** self.prefix_bits(
            vector_count
        )
        return ceil(log(1 - self.recall) / log(1 - collision_probability))


def find_near_duplicate_vectors(
    vectors: DataFrame, projections: ProjectionConfig = ProjectionConfig()
) -> DataFrame:
    """Flag near-duplicates in ``vectors``, which must have ``vec_id`` and an ``embedding`` array.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows in its component whose
    double-precision cosine similarity is at or above the threshold), ``component_id`` (the minimum id in the
    component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    lengths never link. Identical vectors, including duplicate rows, link to each other. A row with a null id links
    normally but is kept only if every id in its component is null. Other columns are ignored. Empty input gives
    an empty result.
    """
    vector_type = (
        "array<float>"
        if get_column_type(vectors, "embedding") == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = null_to_false(is_finite & exists("vector", lambda x: x != 0))
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    hashed = rows.filter(is_valid).withColumn("digest", digest)
    aggregations = (
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    distinct = materialize_with_ids(hashed.groupBy("digest").agg(*aggregations), "node")

    members = materialize(
        distinct.join(_components(distinct, projections), "node"), "members"
    )
    neighbour_counts = _count_neighbours(members, projections.threshold)

    digest_stats = (
        distinct.drop("vector")
        .join(neighbour_counts, "node", "left")
        .select(
            "digest",
            (coalesce("neighbours", "copies") - 1).alias("n_links"),
            coalesce("component_id", "least_id").alias("component_id"),
        )
    )
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result = (
        lookup_join(hashed.drop("vector"), digest_stats, "digest")
        .drop("digest")
        .union(invalid_rows)
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


@stores_only_its_result
def _components(distinct: DataFrame, projections: ProjectionConfig) -> DataFrame:
    """Return the ``component`` of each linked ``node``. Passes run in small batches to bound disk usage."""
    codes = materialize(
        distinct.select("node", "vector").mapInArrow(
            vector_codes.encode, vector_codes.CODES_SCHEMA
        ),
        "codes",
    )
    vector_count = codes.count()
    passes = range(projections.passes(vector_count))
    jobs = [
        passes[start : start + PASSES_PER_JOB] for start in passes[::PASSES_PER_JOB]
    ]
    screened = union_tables(
        [_screen_candidates(codes, job, projections) for job in jobs]
    )
    edges = [screened.selectExpr("leader AS a", "node AS b")]

    unresolved = materialize(
        screened.dropna(subset=["bits"]).select(*ORDER).distinct(), "open"
    )
    job_count = min(
        ceil(unresolved.count() / max(vector_count, 1)),
        ceil(len(passes) / PASSES_PER_JOB),
    )
    for job in range(job_count):
        edges.append(
            _find_window_edges(
                unresolved.filter(col("pass") % job_count == job), distinct, projections
            )
        )
    known = connected_components(union_tables(edges))
    if vector_count <= projections.window:
        return known

    known = materialize(known, "known")
    prefix = shiftright(
        "bits", vector_codes.SIGNATURE_BITS - projections.prefix_bits(vector_count)
    )
    runs = (
        _compute_signatures(codes, job, projections)
        .withColumn("prefix", prefix)
        .select(*RUN, "node")
        for job in jobs
    )
    long_run_edges = [_run_links(rows, known, distinct, projections) for rows in runs]
    return connected_components(
        union_tables([known.selectExpr("component AS a", "node AS b"), *long_run_edges])
    )


def _compute_signatures(
    codes: DataFrame, passes: range, projections: ProjectionConfig
) -> DataFrame:
    """Return one row per code and pass, with the signature in ``bits``."""
    signatures = codes.mapInArrow(
        partial(vector_codes.sign, passes=passes, seed=projections.seed),
        vector_codes.SIGNATURES_SCHEMA,
    )
    rows = signatures.select(
        "node", "code", posexplode("signatures").alias("pass", "bits")
    )
    return rows.withColumns(
        {"pass": col("pass") + passes.start, "length": length("code")}
    )


def _screen_candidates(
    codes: DataFrame, passes: range, projections: ProjectionConfig
) -> DataFrame:
    """Sort the codes for the given passes in one shuffle and materialize the output of ``vector_codes.screen``."""
    sorted_codes = (
        _compute_signatures(codes, passes, projections)
        .repartitionByRange(*ORDER)
        .sortWithinPartitions(*ORDER)
    )
    screen = partial(
        vector_codes.screen, threshold=projections.threshold, window=projections.window
    )
    return materialize(
        sorted_codes.mapInArrow(screen, vector_codes.SCREENED_SCHEMA), "screened"
    )


def _find_window_edges(
    signatures: DataFrame, distinct: DataFrame, projections: ProjectionConfig
) -> DataFrame:
    """Compare a subset of the sorted rows using their full vectors and materialize edges that span the matches.

    Omitting the other rows can only bring a pair closer in sort order. Rows are chunked by rank so that equal
    signatures cannot skew a task. Each chunk (``stretch``) also includes the first window of the next.
    """
    ranked = with_dense_key(signatures, "rank", ORDER, after=-1)
    chunk_size = projections.window * WINDOWS_PER_STRETCH
    chunk, overlap_chunk = (
        floor(greatest(col("rank") - offset, lit(0)) / chunk_size)
        for offset in (0, projections.window)
    )
    assignments = ranked.select(
        "node",
        "pass",
        "length",
        "rank",
        explode(sequence(overlap_chunk, chunk)).alias("stretch"),
    )

    def compare_chunk(stretch: pa.Table) -> pa.Table:
        return _compare_windows(stretch, projections)

    chunks = assignments.join(distinct.select("node", "vector"), "node").groupBy(
        "pass", "length", "stretch"
    )
    return materialize(chunks.applyInArrow(compare_chunk, EDGE_SCHEMA), "links")


@stores_only_its_result
def _run_links(
    rows: DataFrame,
    known: DataFrame,
    distinct: DataFrame,
    projections: ProjectionConfig,
) -> DataFrame:
    """Find edges between ``known`` components, or isolated nodes, within each run longer than the window.

    The largest component in a run is its core. Core members are not compared with each other, which keeps large
    clusters cheap.
    """
    rows = materialize(rows, "runs")
    long_runs = (
        rows.groupBy(*RUN)
        .count()
        .filter(col("count") > projections.window)
        .drop("count")
    )
    long_run_rows = lookup_join(rows, long_runs, RUN, "inner").join(
        known, "node", "left"
    )
    long_run_rows = materialize(
        long_run_rows.withColumn("component", coalesce("component", "node")), "crowded"
    )
    run_stats = (
        long_run_rows.groupBy(*RUN, "component")
        .count()
        .groupBy(*RUN)
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.max("count") / TILE_VECTORS).alias("core_parts"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_VECTORS).alias(
                "outer_parts"
            ),
        )
    )
    rows_with_stats = lookup_join(long_run_rows, run_stats, RUN).withColumn(
        "core", col("component") == col("largest")
    )
    assignments = _assign_tiles(
        rows_with_stats.join(distinct.select("node", "digest", "vector"), "node")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, projections.threshold)

    tiles = assignments.select(*RUN, "i", "j", "part", "component", "vector").groupBy(
        *RUN, "i", "j"
    )
    return tiles.applyInArrow(compare_tile, EDGE_SCHEMA)


def _assign_tiles(rows_with_stats: DataFrame) -> DataFrame:
    """Hash each row into a bucket (``part``) and replicate it to every tile ``i``, ``j`` that includes that bucket.

    No tile pairs two ``core`` buckets.
    """
    # Non-core vectors fill a group's first buckets. Each bucket is paired with every non-core bucket up to itself.
    is_core = col("core")
    outer_buckets = col("outer_parts")
    row_hash = col("digest.high")
    bucket = when(is_core, outer_buckets + pmod(row_hash, "core_parts")).otherwise(
        pmod(row_hash, outer_buckets)
    )
    paired_buckets = sequence(
        lit(0).cast("long"),
        outer_buckets + when(is_core, 0).otherwise(col("core_parts")) - 1,
    )
    assignments = rows_with_stats.filter(outer_buckets > 0).select(
        "*", bucket.alias("part"), explode(paired_buckets).alias("other")
    )
    return assignments.withColumns(
        {"i": least("part", "other"), "j": greatest("part", "other")}
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    matrix = _to_scaled_matrix(tile["vector"])
    components = arrays.numbers(tile["component"])
    buckets = arrays.numbers(tile["part"])
    left, right = (np.flatnonzero(buckets == tile[side][0].as_py()) for side in "ij")
    is_edge = (_cosine_similarities(matrix[left], matrix[right]) >= threshold) & (
        components[left, None] != components[right]
    )
    left_matches, right_matches = np.nonzero(is_edge)
    return build_spanning_edges(components, left[left_matches], right[right_matches])


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled losslessly by a power of two so squares cannot overflow."""
    matrix = arrays.from_lists(vectors)[0].reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _compare_windows(stretch: pa.Table, projections: ProjectionConfig) -> pa.Table:
    stretch = stretch.sort_by("rank")
    window = projections.window
    matrix = _to_scaled_matrix(stretch["vector"])
    pairs = []
    for start in range(0, len(matrix), window):
        is_similar = (
            _cosine_similarities(
                matrix[start : start + window], matrix[start : start + 2 * window]
            )
            >= projections.threshold
        )
        left, right = np.nonzero(is_similar)
        in_window = (left < right) & (right - left <= window)
        pairs.append((start + left[in_window], start + right[in_window]))
    return build_spanning_edges(
        arrays.numbers(stretch["node"]), *map(np.concatenate, zip(*pairs))
    )


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Return each member's ``component_id`` and ``neighbours``, the count of similar rows including its own copies."""
    flagged = materialize(_flag_core_members(members, threshold), "cores")
    is_core = col("core")
    component_stats = flagged.groupBy("component").agg(
        F.min("least_id").alias("component_id"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.ceil(count_if(is_core) / TILE_VECTORS).alias("core_parts"),
        F.ceil(count_if(~is_core) / TILE_VECTORS).alias("outer_parts"),
    )
    rows_with_stats = lookup_join(flagged, component_stats, "component")

    def count_in_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_neighbours(tile, threshold)

    assignments = _assign_tiles(rows_with_stats).select(
        "component", "i", "j", "part", "node", "copies", "vector"
    )
    tiles = assignments.groupBy("component", "i", "j")
    counts = (
        tiles.applyInArrow(count_in_tile, "node long, near long")
        .groupBy("node")
        .agg(F.sum("near").alias("near"))
    )
    neighbours = coalesce("near", lit(0)) + when(is_core, col("core_copies")).otherwise(
        0
    )
    return rows_with_stats.join(counts, "node", "left").select(
        "node", "component_id", neighbours.alias("neighbours")
    )


def _flag_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid, the sum of its unit vectors."""
    normalized = members.withColumn("direction", _normalize_vectors("vector"))
    elements = normalized.select(
        "component", posexplode("direction").alias("axis", "part")
    )
    axis_sums = elements.groupBy("component", "axis").agg(F.sum("part").alias("part"))
    centroid = sort_array(collect_list(struct("axis", "part")))["part"]
    centroids = materialize(
        axis_sums.groupBy("component").agg(centroid.alias("centre")), "centres"
    )
    core_threshold = cos(acos(threshold) / 2) + ROUNDING_MARGIN
    is_core = _dot("direction", "centre") > core_threshold * sqrt(
        _dot("centre", "centre")
    )
    return lookup_join(normalized, centroids, "component").select(
        *members.columns, is_core.alias("core")
    )


def _normalize_vectors(vector_col: str) -> Column:
    """Scale each vector to unit length, using ``hypot`` to compute the norm without overflow."""
    return aggregate(
        vector_col,
        lit(0.0),
        lambda acc, x: hypot(acc, x),
        lambda norm: transform(vector_col, lambda x: x / norm),
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    matrix = _to_scaled_matrix(tile["vector"])
    copies = arrays.numbers(tile["copies"])
    buckets = arrays.numbers(tile["part"])
    left = buckets == tile["i"][0].as_py()
    right = buckets == tile["j"][0].as_py()
    is_similar = _cosine_similarities(matrix[left], matrix[right]) >= threshold
    counts = np.zeros(len(matrix), np.int64)
    counts[left], counts[right] = is_similar @ copies[right], copies[left] @ is_similar
    return pa.table({"node": tile["node"], "near": counts})
