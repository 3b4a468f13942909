"""Store a corpus in shards of given capacities, and reshard it with minimal data movement.

A shard is a list of Parquet files in a manifest. Its rows are sorted by text hash and each hash range forms a
block, so identical texts move together. Resharding computes block sizes, plans the transfers as a minimum-cost
flow, and rewrites only the files that lose a block; the new manifest references the other files in place.
Resharding shuffles no text, and driver-side planning scales with the number of shards, not rows.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom import files
from starloom.functions import deterministic_uniform
from starloom.llm.flow import plan_min_cost_transfers
from starloom.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize
from starloom.session import default_settings
from starloom.sources.tables import create_local_df

MANIFEST_FILE = "manifest.json"
LARGE_BLOCK_FACTOR = 2
SKEWED_BLOCK_FACTOR = 16


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int


class Block(NamedTuple):
    """A range of text hashes in a source shard, or one part of that range if it is skewed."""

    shard: int
    block: int
    part: int
    size: int


@dataclass(frozen=True)
class Shards:
    """A sharded corpus: its document schema and its data files, listed in row order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load the shards from the manifest in ``folder``."""
        manifest = json.loads(files.read_marker(spark, f"{folder}/{MANIFEST_FILE}"))
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            [ShardFile(*entry) for entry in manifest["files"]],
        )

    def save(self, folder: str) -> "Shards":
        """Write the manifest atomically."""
        manifest = json.dumps({"schema": self.schema.jsonValue(), "files": self.files})
        files.write_marker(self.spark, f"{folder}/{MANIFEST_FILE}", manifest)
        return self

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read each document as ``row``, with its ``shard``, zero-based ``slot`` in it, ``size`` and ``path``."""
        file_offsets = []
        shard_row_counts = defaultdict(int)
        for shard, path, rows in self.files:
            file_offsets.append((path, shard, shard_row_counts[shard]))
            shard_row_counts[shard] += rows
        rows = _read_shard_files(
            self.spark,
            self.schema,
            [file.path for file in self.files] if paths is None else paths,
        )
        rows = rows.join(
            _create_broadcast_table(
                self.spark, "path string, shard int, first_slot long", file_offsets
            ),
            "path",
        )
        size = coalesce(octet_length("row.text"), lit(0)).cast("long") + 1
        slot = col("first_slot") + col("row_index")
        return rows.select(
            "shard", slot.alias("slot"), size.alias("size"), "path", "row"
        )


def shard_documents(docs: DataFrame, shard_count: int, target: str) -> Shards:
    """Write ``docs`` under the new folder ``target`` as shards balanced by byte size.

    Rows are hash-partitioned by text, which co-locates identical texts, and then rebalanced by ``reshard``.
    See ``reshard`` for edge cases.
    """
    return reshard(
        write_hash_shards(docs, shard_count, f"{target}/hashed"), shard_count, target
    )


def write_hash_shards(docs: DataFrame, shard_count: int, target: str) -> Shards:
    """Write ``docs`` under the new folder ``target``, assigning each row to a shard by its text hash."""
    shard = pmod(xxhash64("text"), lit(shard_count)).cast("int")
    rows = docs.select(
        shard.alias("shard"),
        deterministic_uniform("text").alias("draw"),
        struct("*").alias("row"),
    )
    sort_keys = ["shard", "draw", "row.doc_id"]
    shard_files = _write(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        docs.schema,
        target,
    )
    return Shards(docs.sparkSession, docs.schema, shard_files).save(target)


def reshard(
    source: Shards,
    capacities: int | Sequence[int],
    target: str,
    zones: Mapping[int, str] | None = None,
    blocks_per_shard: int = 256,
) -> Shards:
    """Redistribute the corpus into shards of ``capacities`` bytes, or that many equal shards if it is an int.

    New files and the manifest are written under ``target``. Source files stay in place, and the manifest lists
    those still in use. ``zones`` optionally maps shards to storage zones, so that moves within a zone are preferred.
    Blocks are indivisible, so a shard's size may differ from its capacity by about one block or document.

    A row's size is the UTF-8 byte length of its text plus 1, so null and empty texts have size 1. Long texts are
    never split. Identical texts and duplicate rows stay co-located unless there are too many to fit. Ties on block
    size are broken by hash order. Nulls and all other columns are stored unchanged. Empty input produces no shard files.
    """
    shard_count = capacities if isinstance(capacities, int) else len(capacities)
    if shard_count < 1:
        raise ValueError("there must be a shard")
    block = _block_number(source, shard_count, blocks_per_shard)
    row_sizes = materialize(
        source.read().select("shard", "slot", "size", "path", block), "weights"
    )
    total_bytes = row_sizes.agg(F.sum("size")).first()[0] or 0
    target_block_size = total_bytes / (shard_count * blocks_per_shard)
    if isinstance(capacities, int):
        capacities = [-(-total_bytes // shard_count)] * shard_count

    block_sizes = row_sizes.groupBy("shard", "block").agg(F.sum("size").alias("size"))
    skewed_blocks = block_sizes.filter(
        col("size") > SKEWED_BLOCK_FACTOR * target_block_size
    ).collect()
    block_splits = [
        (shard, block_id, ceil(size / target_block_size))
        for shard, block_id, size in skewed_blocks
    ]
    part_counts = _create_broadcast_table(
        source.spark, "shard int, block long, parts long", block_splits
    )

    def split_skewed_blocks(rows: DataFrame) -> DataFrame:
        part = col("slot") % coalesce("parts", lit(1))
        return rows.join(part_counts, ["shard", "block"], "left").withColumn(
            "part", part
        )

    blocks_by_shard = defaultdict(list)
    block_keys = ["shard", "block", "part"]
    for row in (
        split_skewed_blocks(row_sizes).groupBy(*block_keys).agg(F.sum("size")).collect()
    ):
        blocks_by_shard[row.shard].append(Block(*row))
    shard_sizes = {
        shard: sum(part.size for part in blocks)
        for shard, blocks in blocks_by_shard.items()
    }
    transfers = plan_min_cost_transfers(shard_sizes, capacities, zones)
    planned_moves = [
        move
        for shard, blocks in blocks_by_shard.items()
        for move in _select_block_moves(blocks, transfers[shard], target_block_size)
    ]
    moves = _create_broadcast_table(
        source.spark, "shard int, block long, part long, destination int", planned_moves
    )

    affected_paths = {
        row.path
        for row in split_skewed_blocks(row_sizes)
        .join(moves, block_keys)
        .select("path")
        .distinct()
        .collect()
    }
    rows = split_skewed_blocks(
        source.read(sorted(affected_paths)).select("*", block)
    ).join(moves, block_keys, "left")
    rewritten_files = _write(
        rows.select(coalesce("destination", "shard").alias("shard"), "row"),
        source.schema,
        target,
    )
    unchanged_files = [file for file in source.files if file.path not in affected_paths]
    return Shards(
        source.spark,
        source.schema,
        sorted(unchanged_files + rewritten_files, key=lambda file: file.shard),
    ).save(target)


def _block_number(source: Shards, shard_count: int, blocks_per_shard: int) -> Column:
    """Bucket each source shard by text hash, finely enough to give a new shard at least ``blocks_per_shard`` blocks."""
    source_shard_count = max(len({file.shard for file in source.files}), 1)
    return floor(
        deterministic_uniform("row.text")
        * blocks_per_shard
        * ceil(shard_count / source_shard_count)
    ).alias("block")


def _select_block_moves(
    blocks: list[Block], transfers: Mapping[int, int], target_block_size: float
) -> Iterator[tuple[int, ...]]:
    """Select the blocks to move out of one shard to satisfy its planned transfers.

    Large hash ranges are retained first, then the rest in hash order, so the moved blocks span few files.
    Outgoing blocks are assigned largest first, each to the destination with the most bytes left to receive.
    """
    remaining_bytes = dict(transfers)
    local_capacity = remaining_bytes.pop(blocks[0].shard, 0)
    range_sizes = defaultdict(int)
    for block in blocks:
        range_sizes[block.block] += block.size
    outgoing_blocks = []
    for block in sorted(
        blocks,
        key=lambda block: (
            -max(range_sizes[block.block], LARGE_BLOCK_FACTOR * target_block_size),
            block,
        ),
    ):
        if block.size <= local_capacity:
            local_capacity -= block.size
        else:
            outgoing_blocks.append(block)
    destination_by_range = {}
    for block in sorted(
        outgoing_blocks, key=lambda block: (-range_sizes[block.block], block)
    ):
        destination = destination_by_range.get(block.block)
        if destination is None or remaining_bytes[destination] < block.size:
            destination = destination_by_range[block.block] = max(
                remaining_bytes, key=remaining_bytes.get
            )
        remaining_bytes[destination] -= block.size
        yield block.shard, block.block, block.part, destination


def _create_broadcast_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a broadcast DataFrame from manifest or plan rows. Its size is bounded by the file or block count."""
    return broadcast(create_local_df(spark, StructType.fromDDL(schema), rows))


def _read_shard_files(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        *map(unquote, uris), recursiveFileLookup=True
    )
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row_index"),
    )


def _write(rows: DataFrame, schema: StructType, target: str) -> list[ShardFile]:
    """Write the ``row`` structs as Parquet partitioned by ``shard``, and return the written files."""
    spark = rows.sparkSession
    folder = f"{target}/data"
    partition_column = "shard"
    while partition_column in map(str.lower, schema.names):
        partition_column += "_"
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.select(col("shard").alias(partition_column), "row.*").write.partitionBy(
            partition_column
        ).parquet(folder)
    row_counts = (
        _read_shard_files(spark, schema, [files.qualify_path(spark, folder)])
        .groupBy("path")
        .count()
        .collect()
    )
    return sorted(
        ShardFile(int(path.split("/")[-2].rpartition("=")[2]), path, count)
        for path, count in row_counts
    )
