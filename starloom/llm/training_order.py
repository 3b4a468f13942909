"""Write token ids as binary shards that are already in shuffled training order.

The documents' token ids are concatenated and split into fixed-length sequences. A keyed Feistel permutation maps
each sequence id to its slot (position in training order), so tasks need no lookup table. Each range of slots is
one file of fixed-stride records, so a trainer reads sequentially and can resume at any slot with one seek.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import files
from starloom.llm import arrays
from starloom.llm.tokens import Vocabulary, materialize_token_stream
from starloom.scratch import SHUFFLE_CLEANUP_SETTINGS
from starloom.session import default_settings

FEISTEL_ROUNDS = 8
LAYOUT_FILE = "layout.json"

PIECES_SCHEMA = (
    "shard long, slot long, sequence_id long, offset long, doc_id long, ids binary"
)
INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. It is written last, so its file also acts as a success marker."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    pad_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    target: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    waves: int = 3,
) -> DataFrame:
    """Write ``shard-<number>.bin`` files, an ``index`` table and the layout into the new or empty ``target``.

    Returns the index, with one row per sequence: its ``slot``, ``sequence_id`` in document order, ``shard``,
    ``byte_offset``, ``n_tokens``, record ``crc32`` and the ``doc_ids`` it contains. The same documents and ``key``
    produce identical bytes regardless of partitioning. The shards are written in up to ``waves`` passes, each of
    which shuffles only the token ids of its own shards.

    Every token is written once; only the stream's last sequence is padded, with the end-of-document token. A null
    or empty text yields only that token, and a long text spans multiple sequences. Duplicate rows are preserved.
    Null document ids sort last, and ties on id are broken by text hash. Other columns are ignored. Empty input
    produces no shards and an empty index.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    if files.children(spark, target):
        raise FileExistsError(f"{target} is not empty")
    files.make_folder(spark, target)
    token_stream = materialize_token_stream(docs, vocabulary)
    folder = files.qualify_path(spark, target)
    n_tokens = token_stream.agg(F.sum("n_tokens")).first()[0] or 0
    layout = ShardLayout(
        n_tokens,
        sequence_length,
        sequences_per_shard,
        vocabulary.dtype,
        vocabulary.end_id,
        key,
    )

    def write_shard_group(chunks: pa.Table) -> pa.Table:
        return _write_shard(chunks, layout, folder)

    shards = range(max(layout.n_shards, 1))
    shards_per_wave = -(-len(shards) // waves)
    for first_shard in shards[::shards_per_wave]:
        chunks = token_stream.mapInArrow(
            partial(
                _split_at_sequence_boundaries,
                layout=layout,
                wave=shards[first_shard : first_shard + shards_per_wave],
            ),
            PIECES_SCHEMA,
        )
        with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            chunks.groupBy("shard").applyInArrow(
                write_shard_group, INDEX_SCHEMA
            ).write.parquet(f"{target}/index", mode="append")
    files.write_marker(spark, f"{target}/{LAYOUT_FILE}", json.dumps(asdict(layout)))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in a completed ``folder`` (absolute path or URI) in training order from ``first_slot``."""
    filesystem, root = FileSystem.from_uri(folder)
    with filesystem.open_input_stream(f"{root}/{LAYOUT_FILE}") as layout_file:
        layout = ShardLayout(**json.loads(layout_file.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.n_shards):
        with filesystem.open_input_file(_shard_path(root, shard)) as shard_file:
            shard_file.seek(
                min(
                    max(first_slot - shard * layout.shard_sequences, 0) * layout.stride,
                    shard_file.size(),
                )
            )
            while record := shard_file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(count)`` determined by ``key``.

    A Feistel network permutes a domain rounded up to a power of four. Out-of-range results are permuted again
    until they fall in range (cycle walking), which keeps the mapping bijective.
    """
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    seed = arrays.mix64(np.array([key % (1 << 64)], np.uint64))
    round_keys = arrays.mix64(
        seed + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * arrays.GOLDEN
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (arrays.mix64(right ^ round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.view(np.int64)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, wave: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, and yield the chunks and their locations for the shards in ``wave``."""
    length = layout.sequence_length
    for batch in arrays.iter_bounded_batches(batches, "ids"):
        ids, offsets = arrays.from_binary(batch["ids"], layout.dtype)
        position = arrays.numbers(batch["position"])
        chunk_counts = (
            (position + np.diff(offsets) - 1) // length - position // length + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        sequence_ids = arrays.spans(position // length, chunk_counts)
        start = np.maximum(sequence_ids * length, position[doc_indices])
        slot = permute(sequence_ids, layout.n_sequences, layout.key)
        shard = slot // layout.shard_sequences
        chunks = {
            "shard": shard,
            "slot": slot,
            "sequence_id": sequence_ids,
            "offset": start % length,
            "doc_id": batch["doc_id"].take(doc_indices),
            "ids": arrays.to_binary(
                ids,
                np.append(
                    offsets[doc_indices] + start - position[doc_indices], len(ids)
                ),
            ),
        }
        yield pa.record_batch(chunks).filter(
            (shard >= wave.start) & (shard < wave.stop)
        )


def _write_shard(chunks: pa.Table, layout: ShardLayout, folder: str) -> pa.Table:
    """Assemble one shard, write it atomically and return its index rows. Task retries skip an existing file."""
    shard = chunks["shard"][0].as_py()
    rows = arrays.numbers(chunks["slot"]) % layout.shard_sequences
    offsets = arrays.numbers(chunks["offset"])
    records = np.full(
        (rows.max() + 1, layout.sequence_length), layout.pad_id, layout.dtype
    )
    n_tokens = np.zeros(len(records), np.int64)
    for row, offset, chunk in zip(rows.tolist(), offsets.tolist(), chunks["ids"]):
        ids = np.frombuffer(chunk.as_buffer(), layout.dtype)
        records[row, offset : offset + len(ids)] = ids
        n_tokens[row] += len(ids)

    filesystem, root = FileSystem.from_uri(folder)
    if filesystem.get_file_info(_shard_path(root, shard)).type == FileType.NotFound:
        temp_path = f"{root}/_draft-{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(records.ravel().view(np.uint8))
        filesystem.move(temp_path, _shard_path(root, shard))

    sort_order = np.lexsort((offsets, rows))
    row_offsets = arrays.runs(rows[sort_order])
    return pa.table(
        {
            **{
                name: chunks[name].take(sort_order[row_offsets[:-1]])
                for name in ("slot", "sequence_id", "shard")
            },
            "byte_offset": np.arange(len(records)) * layout.stride,
            "n_tokens": n_tokens,
            "crc32": [zlib.crc32(record) for record in records],
            "doc_ids": arrays.to_lists(
                arrays.whole(chunks["doc_id"].take(sort_order)), row_offsets
            ),
        }
    )
