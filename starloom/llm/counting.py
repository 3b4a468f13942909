"""Compute the corpus-wide frequency of each key in each block.

Equivalent to ``groupBy(key).count()`` joined back to the occurrences, but scales to as many keys as the corpus
has words. Each block pre-aggregates its keys, so even a heavily skewed key is shuffled only once per block.
A block emits one row of delta-encoded keys per key range and receives the totals in the same order, without
the keys. This costs about eight bytes per key, a fifth of the cost of one row per key, and no task holds
more than one block or one range. Keys are hashes, and only their upper 63 bits are used.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.scratch import materialize

KEYS_PER_RANGE = 1 << 20
MIN_RANGES = 16

REQUEST_SCHEMA = "block long, range long, keys binary, counts binary"
RESPONSE_SCHEMA = (
    "block long, range long, totals binary, n_counted long, n_distinct long"
)

KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | bool]]


class KeyCounts(NamedTuple):
    """A block's distinct-key index per occurrence, plus one occurrence index and the corpus-wide count per key."""

    key_at: np.ndarray
    example: np.ndarray
    totals: np.ndarray


def count_keys(
    blocks: DataFrame, extract_keys: KeyExtractor, occurrence_count: int
) -> DataFrame:
    """Materialize the count responses for all ``blocks``, which ``read_counts`` decodes one ``block`` at a time.

    ``extract_keys`` returns the keys of a one-row batch and a mask of those to count; the rest are only looked up.
    Across all responses, ``n_counted`` sums to the counted occurrences and ``n_distinct`` to their distinct keys.
    """
    range_count = max(occurrence_count // KEYS_PER_RANGE + 1, MIN_RANGES)
    range_width = (1 << 63) // range_count + 1

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                yield _build_count_requests(
                    block_id, *extract_keys(batch.slice(row_index, 1)), range_width
                )

    requests = blocks.mapInArrow(iter_requests, REQUEST_SCHEMA)
    return materialize(
        requests.groupBy("range").applyInArrow(
            _aggregate_count_requests, RESPONSE_SCHEMA
        ),
        "counts",
        "zstd",
    )


def read_counts(keys: np.ndarray, responses: pa.Table) -> KeyCounts:
    """Decode one block's count responses and align them with its keys."""
    sort_indices = np.argsort(keys)
    run_offsets = arrays.runs(keys[sort_indices] >> 1)
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[sort_indices] = arrays.parent_indices(run_offsets)
    totals, _ = arrays.from_varints(responses.sort_by("range")["totals"])
    return KeyCounts(inverse_indices, sort_indices[run_offsets[:-1]], totals)


def _build_count_requests(
    block_id: int, keys: np.ndarray, count_mask: np.ndarray | bool, range_width: int
) -> pa.RecordBatch:
    flagged_keys = np.sort(keys >> 1 << 1 | count_mask)
    run_offsets = arrays.runs(flagged_keys >> 1)
    distinct_keys = (flagged_keys[run_offsets[:-1]] >> 1).view(np.int64)
    range_offsets = arrays.runs(distinct_keys // range_width)
    first_keys = distinct_keys[range_offsets[:-1]]
    deltas = np.diff(distinct_keys, prepend=0)
    deltas[range_offsets[:-1]] = first_keys
    return pa.record_batch(
        {
            "block": np.full(len(first_keys), block_id),
            "range": first_keys // range_width,
            "keys": arrays.to_varints(deltas, range_offsets),
            "counts": arrays.to_varints(
                arrays.list_sums(flagged_keys & 1, run_offsets), range_offsets
            ),
        }
    )


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    deltas, offsets = arrays.from_varints(questions["keys"])
    counts, _ = arrays.from_varints(questions["counts"])
    deltas[offsets[1:-1]] -= arrays.list_sums(deltas, offsets)[:-1]
    keys = np.cumsum(deltas)
    sort_indices = np.argsort(keys, kind="stable")
    run_offsets = arrays.runs(keys[sort_indices])
    totals = arrays.list_sums(counts[sort_indices], run_offsets)
    counts[sort_indices] = np.repeat(totals, np.diff(run_offsets))
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "range": questions["range"],
            "totals": arrays.to_varints(counts, offsets),
            "n_counted": is_first_row * totals.sum(),
            "n_distinct": is_first_row * np.count_nonzero(totals),
        }
    )
