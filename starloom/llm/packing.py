"""Pack documents, in order, into sequences of bounded length using minimum-cost split points.

A dynamic program picks the splits that minimise padding plus a penalty for each split inside a document. The token
stream is divided at document boundaries into chunks of a few hundred sequences. Each chunk is planned in its own
task from the split positions alone, at the cost of about one partially filled sequence per chunk.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from starloom.functions import ColumnOrName
from starloom.llm import arrays
from starloom.llm.tokens import Vocabulary, materialize_token_stream
from starloom.operators.ordering import with_running_totals
from starloom.scratch import materialize

FORCED_CUTS_PER_SEQUENCE = 64

BOUNDARY_SCHEMA = "stretch long, position long, n_tokens long, sentence_ends binary"
PLAN_SCHEMA = "position long, start long, length long, offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length and the penalties for splitting a document, measured in padding tokens."""

    capacity: int = 4096
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 256
    stretch_sequences: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.stretch_sequences) < 1
            or min(self.sentence_penalty, self.mid_sentence_penalty) < 0
        ):
            raise ValueError("sizes must be positive, and penalties not negative")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
    order_by: tuple[ColumnOrName, ...] = (),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its token
    ``ids`` as bytes of ``vocabulary.dtype``, and its ``sequence_id`` and ``offset`` in that sequence, both zero-based
    and contiguous. Duplicate rows are packed separately and distinguished by ``doc_position``, the document's offset
    in the token stream.

    Documents are sorted by ``order_by``, then by id (nulls last), with ties broken by text hash. A null or empty text
    yields only the end-of-document token. A long text spans multiple sequences and is split mid-sentence if
    necessary. Other columns are ignored. Empty input produces an empty result.
    """
    stream = materialize_token_stream(docs, vocabulary, order_by)
    find_boundaries = partial(
        _find_sentence_boundaries,
        closes=vocabulary.sentence_ends(),
        dtype=vocabulary.dtype,
        packing=packing,
    )

    def plan_chunk(chunk: pa.Table) -> pa.Table:
        return _plan_chunk(chunk, packing)

    chunks = (
        stream.select("position", "ids")
        .mapInArrow(find_boundaries, BOUNDARY_SCHEMA)
        .groupBy("stretch")
    )
    pieces = materialize(chunks.applyInArrow(plan_chunk, PLAN_SCHEMA), "pieces")
    numbered_pieces = with_running_totals(
        pieces, ["position", "start"], {"opened": (col("offset") == 0).cast("long")}
    )
    bytes_per_token = np.dtype(vocabulary.dtype).itemsize
    ids = substring(
        "ids",
        (col("start") * bytes_per_token + 1).cast("int"),
        (col("length") * bytes_per_token).cast("int"),
    )
    return stream.join(numbered_pieces, "position").select(
        "doc_id",
        "start",
        "length",
        col("n_tokens").alias("doc_tokens"),
        ids.alias("ids"),
        (col("opened") - 1).alias("sequence_id"),
        "offset",
        col("position").alias("doc_position"),
    )


def assemble_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into one row per ``sequence_id``, with its ``ids`` and piece ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which trainers batch without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    pad_bytes = np.array([pad_id], vocabulary.dtype).tobytes()
    n_bytes = when(bit_count("length") == 1, col("length")).otherwise(capacity) * len(
        pad_bytes
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, n_bytes.cast("int"), lit(pad_bytes))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def find_min_cost_splits(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return splits from the first position to the last, at most ``capacity`` apart, minimising padding plus penalties.

    A sequence from ``i`` to ``j`` costs ``best[i] + capacity - (positions[j] - positions[i])``. The optimal start
    is therefore the one within ``capacity`` that minimises ``best[i] + positions[i]``. A monotonic queue keeps that
    start at its front, so each position takes amortised constant time.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > capacity:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += capacity + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _find_sentence_boundaries(
    batches: Iterator[pa.RecordBatch],
    closes: np.ndarray,
    dtype: str,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's sentence end offsets. The end-of-document token stays attached to the last sentence."""
    for batch in arrays.iter_bounded_batches(batches, "ids"):
        ids, offsets = arrays.from_binary(batch["ids"], dtype)
        ends = np.flatnonzero(closes[ids]) + 1
        doc_idx = np.searchsorted(offsets, ends) - 1
        is_interior = ends < offsets[doc_idx + 1] - 1
        ends = ends[is_interior]
        doc_idx = doc_idx[is_interior]
        yield pa.record_batch(
            {
                "stretch": arrays.numbers(batch["position"])
                // (packing.capacity * packing.stretch_sequences),
                "position": batch["position"],
                "n_tokens": np.diff(offsets),
                "sentence_ends": arrays.to_varints(
                    ends - offsets[doc_idx], np.searchsorted(ends, offsets)
                ),
            }
        )


def _plan_chunk(chunk: pa.Table, packing: PackingConfig) -> pa.Table:
    chunk = chunk.sort_by("position")
    doc_starts = arrays.numbers(chunk["position"])
    doc_boundaries = np.append(
        doc_starts, doc_starts[-1] + chunk["n_tokens"][-1].as_py()
    )
    sentence_ends, doc_offsets = arrays.from_varints(chunk["sentence_ends"])
    sentence_boundaries = np.sort(
        np.append(
            doc_boundaries, sentence_ends + np.repeat(doc_starts, np.diff(doc_offsets))
        )
    )

    step = max(packing.capacity // FORCED_CUTS_PER_SEQUENCE, 1)
    n_steps = np.append(-(-np.diff(sentence_boundaries) // step), 1)
    offset_in_sentence = arrays.spans(0, n_steps) * step
    positions = np.repeat(sentence_boundaries, n_steps) + offset_in_sentence
    penalties = np.where(
        offset_in_sentence > 0, packing.mid_sentence_penalty, packing.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_boundaries)] = 0

    splits = np.array(
        find_min_cost_splits(positions.tolist(), penalties.tolist(), packing.capacity)
    )
    piece_boundaries = np.union1d(splits, doc_boundaries)
    starts = piece_boundaries[:-1]
    doc_start = doc_starts[np.searchsorted(doc_starts, starts, "right") - 1]
    offset = starts - splits[np.searchsorted(splits, starts, "right") - 1]
    return pa.table(
        {
            "position": doc_start,
            "start": starts - doc_start,
            "length": np.diff(piece_boundaries),
            "offset": offset,
        }
    )
