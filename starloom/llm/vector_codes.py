"""Int8 vector quantization and cosine similarity bounds computed from the quantized codes alone.

The angular quantization error can be bounded from the code. Each pair of codes is therefore a definite match,
a definite non-match, or too close to the threshold to decide. Only the last case needs the original vectors.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import acos, asin, cos, inf, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import arrays
from starloom.llm.linking import find_component_roots

SIGNATURE_BITS = 64
MAX_QUANTIZED_VALUE = 127

CODES_SCHEMA = "node long, code binary"
SIGNATURES_SCHEMA = f"{CODES_SCHEMA}, signatures array<long>"
SCREENED_SCHEMA = "node long, pass int, length int, bits long, leader long"


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize each ``vector`` to an int8 ``code``. Vectors must be non-zero."""
    for batch in batches:
        values, offsets = arrays.from_lists(batch["vector"])
        max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1]).astype(np.float64)
        codes = np.rint(
            values / np.repeat(max_abs, np.diff(offsets)) * MAX_QUANTIZED_VALUE
        ).astype(np.int8)
        yield pa.record_batch(
            {"node": batch["node"], "code": arrays.to_binary(codes, offsets)}
        )


def sign(
    batches: Iterator[pa.RecordBatch], passes: range, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add LSH ``signatures``: the sign bits of each code's random projections, packed into one integer per pass."""
    for batch in arrays.iter_bounded_batches(batches, "code"):
        lengths = arrays.numbers(pc.binary_length(batch["code"]))
        for length in np.unique(lengths).tolist():
            sub_batch = batch.filter(lengths == length)
            generators = (
                np.random.default_rng([seed, pass_index, length])
                for pass_index in passes
            )
            planes = np.hstack(
                [
                    rng.standard_normal((length, SIGNATURE_BITS), np.float32)
                    for rng in generators
                ]
            )
            signatures = (
                np.packbits(_codes_to_matrix(sub_batch["code"]) @ planes > 0)
                .view(">i8")
                .astype(np.int64)
            )
            offsets = len(passes) * np.arange(len(sub_batch) + 1)
            yield sub_batch.append_column(
                "signatures", arrays.to_lists(signatures, offsets)
            )


def screen(
    batches: Iterator[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Compare one partition of sorted codes in a sliding window, keeping one batch and one window in memory.

    Each output row has the ``leader`` it is definitely connected to. ``bits`` is set only for unresolved rows:
    those with an ambiguous match, or so close to a partition boundary that their window crosses it.
    """
    overlap, rows_seen = [], 0
    for batch in arrays.iter_bounded_batches(batches, "code"):
        yield _mark_all_unresolved(batch[: max(window - rows_seen, 0)])
        (rows,) = pa.Table.from_batches([*overlap, batch]).combine_chunks().to_batches()
        group_keys = arrays.numbers(rows["pass"]).astype(
            np.int64
        ) << 32 | arrays.numbers(rows["length"])
        for start, end in pairwise(arrays.runs(group_keys).tolist()):
            yield _screen_sorted_rows(rows[start:end], threshold, window)
        overlap = [rows[-window:]]
        rows_seen = rows_seen + len(batch)
    yield from map(_mark_all_unresolved, overlap)


def cosine_bounds(codes: np.ndarray, threshold: float) -> tuple[float, float]:
    """Return the minimum cosine similarity between two ``codes`` for a possible match and for a definite match.

    The rounding error is at most 0.5 per component. The bounds also allow for float32 summation error.
    """
    dim = codes.shape[1]
    angle_error = 2 * asin(
        min(sqrt(dim) / 2 / np.linalg.norm(codes.astype(np.float64), axis=1).min(), 1)
    )
    angle = acos(threshold)
    tol = 4 * (dim + 1) * float(np.finfo(np.float32).eps)
    return cos(min(angle + angle_error, pi)) - tol, (
        cos(angle - angle_error) + tol if angle_error < angle else inf
    )


def _codes_to_matrix(codes: pa.Array) -> np.ndarray:
    return (
        arrays.from_binary(codes, np.int8)[0].reshape(len(codes), -1).astype(np.float32)
    )


def _mark_all_unresolved(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.select(["node", "pass", "length", "bits"]).append_column(
        "leader", rows["node"]
    )


def _screen_sorted_rows(
    rows: pa.RecordBatch, threshold: float, window: int
) -> pa.RecordBatch:
    nodes = arrays.numbers(rows["node"])
    groups, is_unresolved = _find_definite_groups(
        _codes_to_matrix(rows["code"]), threshold, window
    )
    leaders = np.full(len(nodes), nodes.max())
    np.minimum.at(leaders, groups, nodes)
    bits = pa.array(arrays.numbers(rows["bits"]), mask=~is_unresolved)
    result = rows.select(["node", "pass", "length"]).append_column("bits", bits)
    return result.append_column("leader", pa.array(leaders[groups])).filter(
        is_unresolved | (leaders[groups] != nodes)
    )


def _find_definite_groups(
    codes: np.ndarray, threshold: float, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component ID over definite matches, and whether it may match a row in another component.

    Consecutive matching rows are collapsed into a run without enumerating its pairs, which keeps large groups cheap.
    """
    lower_bound, upper_bound = cosine_bounds(codes, threshold)
    unit_vectors = codes / np.linalg.norm(codes, axis=1, keepdims=True)
    run_ids = arrays.lengths_to_offsets(
        (unit_vectors[:-1] * unit_vectors[1:]).sum(axis=1) < upper_bound
    ).astype(np.int32)
    pairs = []
    for start in range(0, len(unit_vectors), window):
        left_slice = slice(start, start + window)
        right_slice = slice(start, start + 2 * window)
        cosines = unit_vectors[left_slice] @ unit_vectors[right_slice].T
        candidates = np.flatnonzero(
            (cosines >= lower_bound)
            & (run_ids[left_slice, None] < run_ids[right_slice])
        )
        left, right = np.divmod(candidates, cosines.shape[1])
        in_window = right - left <= window
        pairs.append(
            (
                start + left[in_window],
                start + right[in_window],
                cosines.ravel()[candidates[in_window]] >= upper_bound,
            )
        )
    left, right, is_definite = map(np.concatenate, zip(*pairs))
    groups = find_component_roots(
        run_ids[-1] + 1, run_ids[left[is_definite]], run_ids[right[is_definite]]
    )[run_ids]
    is_ambiguous = groups[left] != groups[right]
    is_unresolved = np.zeros(len(unit_vectors), bool)
    is_unresolved[left[is_ambiguous]] = is_unresolved[right[is_ambiguous]] = True
    return groups, is_unresolved
