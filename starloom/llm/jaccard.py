"""Exact Jaccard self-join of documents, as a blocked product of their shingle incidence matrix with its transpose.

Each matrix row is a distinct shingle set, and the product holds the intersection sizes. Bounds derived from set
sizes prune the product without dropping any matching pair:

- A shingle unique to one document contributes to no intersection and gets no column. A row is dropped if the
  fraction of its shingles that remain is below the threshold.
- With columns sorted by ascending frequency, the overlap of two rows is bounded by the columns remaining in each
  from their first shared one. Candidates must therefore share a rare column (prefix filter) and have compatible
  sizes (size filter).
- Rows already in the same component need no comparison. The first pass multiplies each column's first block with
  its other blocks, which connects a near-duplicate cluster in linear time. The second pass compares only rows
  that are still in different components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    lit,
    mode,
    posexplode,
    struct,
    when,
)

from starloom.llm import arrays
from starloom.llm.counting import count_keys, read_counts
from starloom.llm.documents import document_key
from starloom.llm.linking import EDGE_SCHEMA, build_spanning_edges
from starloom.llm.words import (
    get_block_metadata,
    get_block_word_hashes,
    materialize_word_blocks,
    hash_ngrams,
    ngram_start_positions,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import Ranges, materialize_with_running_total
from starloom.scratch import materialize, stores_only_its_result

BLOCK_ENTRIES = 1 << 19
BLOCK_ROWS = 1 << 10
WORK_CELLS = 1 << 20
DENSE_SPEEDUP = 256
LEFT, RIGHT = 1, 2


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Each document is a set of ``shingle_words``-word shingles, ASCII-lowercased and hashed to 63 bits. A shorter
    text forms a single shingle. Returns one row per input row with ``doc_id``, ``n_shingles`` and
    ``component_id``, the minimum id in the component.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated. The threshold is
    inclusive, and duplicate rows match each other. Rows with a null id are matched normally, and a component with
    only null ids has a null ``component_id``. Other columns are ignored. Empty input returns an empty result.
    """
    clustered = _with_leaders(docs, shingle_words, threshold)
    return clustered.select(
        "document.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each ``jaccard_components`` component.

    Ties on id are broken by text hash. Rows with the same id and text are deduplicated even if the text has no
    words. All input columns are preserved, regardless of their names.
    """
    clustered = _with_leaders(docs, shingle_words, threshold)
    duplicates = clustered.filter(col("document") != col("leader")).select("document")
    # Add a tombstone row per near duplicate, so a single shuffle removes both near and exact duplicates.
    with_tombstones = docs.select(document_key(), struct("*").alias("row")).unionByName(
        duplicates, allowMissingColumns=True
    )
    first_row = first("row", ignorenulls=True).alias("row")
    is_duplicate = bool_or(isnull("row")).alias("follows")
    return (
        with_tombstones.groupBy("document")
        .agg(first_row, is_duplicate)
        .filter(~col("follows"))
        .select("row.*")
    )


@stores_only_its_result
def _with_leaders(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and ``leader``, the minimum key in its component."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    sets = _shingle_sets(docs, shingle_words, share)
    linkable = sets.filter("linkable")
    matrix = _build_block_matrix(linkable)
    entries = _get_prefix_entries(matrix, share)

    labelled_entries, members = (
        df.withColumn("component", col("row")) for df in (entries, matrix)
    )
    label_mapping = _connect(
        matrix, labelled_entries.filter("leads"), labelled_entries, share
    )
    remaining = _relabel_components(
        labelled_entries.filter(~col("leads")), label_mapping
    )
    members = _relabel_components(members, label_mapping)
    non_dominant = materialize(_exclude_dominant_component(remaining), "strays")
    if not non_dominant.isEmpty():
        members = _relabel_components(
            members, _connect(matrix, non_dominant, remaining, share)
        )

    members = materialize(members.select("component", "content", "document"), "members")
    representatives = lookup_join(
        members,
        members.groupBy("component").agg(F.min("document").alias("leader")),
        "component",
    )
    linked = lookup_join(
        linkable, representatives.select("content", "leader"), "content"
    )
    singletons = sets.filter(~col("linkable")).withColumn("leader", col("document"))
    return linked.unionByName(singletons).select("document", "n_shingles", "leader")


@stores_only_its_result
def _shingle_sets(docs: DataFrame, shingle_words: int, share: Fraction) -> DataFrame:
    """Return one row per document with its set size, ``content`` hash and shared shingles, rarest first."""
    blocks = materialize_word_blocks(docs, document_key())
    word_count = blocks.agg(F.sum("n_words")).first()[0] or 0
    counts = count_keys(
        blocks,
        lambda block: (_hash_shingles(block, shingle_words)[0], True),
        word_count,
    )

    def summarize_block(block: pa.Table, count_responses: pa.Table) -> pa.Table:
        return _summarize_shingle_sets(block, count_responses, shingle_words, share)

    document_type = blocks.schema["about"].dataType.elementType.simpleString()
    schema = f"document {document_type}, n_shingles long, linkable boolean, content binary, anchor long, columns array<long>"
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(summarize_block, schema)
    )


def _hash_shingles(
    block: pa.RecordBatch | pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle in a block, including duplicates."""
    words, offsets = get_block_word_hashes(block)
    starts, ngram_offsets = ngram_start_positions(offsets, shingle_words)
    lengths = np.diff(offsets)
    short_docs = np.flatnonzero((lengths > 0) & (lengths < shingle_words))
    short_doc_hashes = arrays.hash_lists(
        words[arrays.spans(offsets[short_docs], lengths[short_docs])],
        arrays.lengths_to_offsets(lengths[short_docs]),
    )
    return np.append(
        hash_ngrams(words, shingle_words)[starts], short_doc_hashes
    ), np.append(arrays.parent_indices(ngram_offsets), short_docs)


def _summarize_shingle_sets(
    block: pa.Table, count_responses: pa.Table, shingle_words: int, share: Fraction
) -> pa.Table:
    documents = get_block_metadata(block)
    hashes, doc_indices = _hash_shingles(block, shingle_words)
    shingle_ids, occurrence_indices, totals = read_counts(hashes, count_responses)
    pairs, in_doc_counts = np.unique(
        doc_indices << 32 | shingle_ids, return_counts=True
    )
    pair_docs = pairs >> 32
    pair_shingles = pairs & 0xFFFFFFFF
    columns = hashes[occurrence_indices[pair_shingles]] >> 1
    totals = totals[pair_shingles]

    bounds = np.arange(len(documents) + 1)
    offsets = np.searchsorted(pair_docs, bounds)
    is_shared = totals > in_doc_counts
    sizes = np.diff(offsets)
    linkable = (sizes > 0) & (
        arrays.list_sums(is_shared, offsets) * share.denominator
        >= sizes * share.numerator
    )
    content_hashes = np.column_stack(
        [
            arrays.list_sums(columns, offsets),
            arrays.list_sums(arrays.mix64(columns), offsets),
        ]
    )

    keep_mask = is_shared & linkable[pair_docs]
    pair_docs = pair_docs[keep_mask]
    columns = columns[keep_mask].view(np.int64)
    totals = totals[keep_mask]
    offsets = np.searchsorted(pair_docs, bounds)
    return pa.table(
        {
            "document": documents,
            "n_shingles": sizes,
            "linkable": linkable,
            "content": arrays.to_binary(content_hashes.ravel(), 2 * bounds),
            "anchor": np.append(columns, 0)[offsets[:-1]],
            "columns": arrays.to_lists(
                columns[np.lexsort((totals, pair_docs))], offsets
            ),
        }
    )


def _build_block_matrix(sets: DataFrame) -> DataFrame:
    """Number the distinct sets and split them into bounded blocks. Sorting by min hash co-locates similar rows."""
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "anchor", "columns")
    )
    rows = sets.groupBy("content").agg(
        F.min("document").alias("document"), *first_values
    )
    weighted = rows.withColumn(
        "weight", greatest(F.size("columns"), lit(BLOCK_ENTRIES // BLOCK_ROWS))
    )
    numbered = materialize_with_running_total(
        weighted, "row", col("weight"), Ranges.sample(sets, ["anchor", "content"])
    )
    return numbered.withColumn("block", _integer_divide(col("row") - 1, BLOCK_ENTRIES))


def _get_prefix_entries(matrix: DataFrame, share: Fraction) -> DataFrame:
    """Return the prefix entries: those that can be the first shared column of a matching pair.

    ``partner_limit`` is the largest set size an entry can match. ``leads`` flags entries in a column's first block.
    """
    numerator = share.numerator
    denominator = share.denominator
    size = col("n_shingles")
    min_overlap = _integer_divide(size * numerator + denominator - 1, denominator)
    prefix = F.slice("columns", 1, (F.size("columns") - min_overlap + 1).cast("int"))
    rows = matrix.select(
        "row",
        "block",
        "n_shingles",
        F.size("columns").alias("width"),
        prefix.alias("rarest"),
    )
    entries = rows.select(
        "row",
        "block",
        "n_shingles",
        "width",
        posexplode("rarest").alias("skipped", "column"),
    )
    max_overlap = (col("width") - col("skipped")).cast("long")
    entries = entries.withColumn(
        "partner_limit",
        _integer_divide(max_overlap * (numerator + denominator), numerator) - size,
    )

    column_stats = entries.groupBy("column").agg(
        count("*").alias("rows"),
        F.min("block").alias("first"),
        *_size_bound_aggregates(),
    )
    candidates = lookup_join(
        entries, column_stats.filter(col("rows") > 1), "column", "inner"
    ).filter(_passes_size_filter())
    in_first_block = (col("block") == col("first")).alias("leads")
    return materialize(
        candidates.select(
            "column", "row", "block", "n_shingles", "partner_limit", in_first_block
        ),
        "entries",
    )


def _size_bound_aggregates() -> list[Column]:
    return [
        F.min("n_shingles").alias("smallest"),
        F.max("partner_limit").alias("widest_limit"),
    ]


def _passes_size_filter() -> Column:
    return (col("smallest") <= col("partner_limit")) & (
        col("n_shingles") <= col("widest_limit")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _relabel_components(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, label_mapping.toDF("component", "merged"), "component")
    return labelled.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _exclude_dominant_component(entries: DataFrame) -> DataFrame:
    """Drop entries in each column's most frequent component. Any unconnected pair has at least one row outside it."""
    dominant = entries.groupBy("column").agg(
        mode("component", deterministic=True).alias("main")
    )
    return (
        lookup_join(entries, dominant, "column")
        .filter(col("component") != col("main"))
        .drop("main")
    )


@stores_only_its_result
def _connect(
    matrix: DataFrame, left: DataFrame, right: DataFrame, share: Fraction
) -> DataFrame:
    """Return new labels for components connected by matching ``left`` and ``right`` entries that share a column.

    A tile is the product of two blocks. It receives only the rows that have a candidate match in that tile.
    """
    left_candidates = _find_candidate_blocks(left, right).withColumns(
        {"i": col("block"), "j": col("other"), "side": lit(LEFT)}
    )
    right_candidates = _find_candidate_blocks(right, left).withColumns(
        {"i": col("other"), "j": col("block"), "side": lit(RIGHT)}
    )
    tile_rows = (
        left_candidates.unionByName(right_candidates)
        .groupBy("row", "component", "i", "j")
        .agg(bit_or("side").alias("sides"))
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, share)

    tiles = lookup_join(
        tile_rows, matrix.select("row", "n_shingles", "columns"), "row", "inner"
    ).groupBy("i", "j")
    return connected_components(tiles.applyInArrow(find_edges, EDGE_SCHEMA))


def _find_candidate_blocks(entries: DataFrame, other_entries: DataFrame) -> DataFrame:
    """Pair each entry with every ``other`` block that may contain a match in a different component."""
    sole_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("connected")
    block_stats = other_entries.groupBy("column", col("block").alias("other")).agg(
        sole_component, *_size_bound_aggregates()
    )
    return lookup_join(entries, block_stats, "column", "inner").filter(
        _passes_size_filter() & ~col("component").eqNullSafe(col("connected"))
    )


def _find_tile_edges(tile: pa.Table, share: Fraction) -> pa.Table:
    sides = arrays.numbers(tile["sides"])
    sizes = arrays.numbers(tile["n_shingles"])
    left_mask = sides & LEFT > 0
    right_mask = sides & RIGHT > 0
    overlap = count_overlaps(*arrays.from_lists(tile["columns"]), left_mask, right_mask)
    scaled_min_overlap = (
        np.add.outer(sizes[left_mask], sizes[right_mask]) * share.numerator
    )
    left, right = np.nonzero(
        overlap * (share.numerator + share.denominator) >= scaled_min_overlap
    )
    components = arrays.numbers(tile["component"])
    return build_spanning_edges(
        components, np.flatnonzero(left_mask)[left], np.flatnonzero(right_mask)[right]
    )


def count_overlaps(
    columns: np.ndarray,
    offsets: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Multiply the ``left_mask`` rows of a sparse binary matrix by the transpose of its ``right_mask`` rows.

    The product is accumulated by column. Columns that contribute to many of its cells use dense multiplication.
    """
    order = np.argsort(columns)
    rows = arrays.parent_indices(offsets)[order]
    column_offsets = arrays.runs(columns[order])
    left, right = (
        _SparseColumnMatrix(rows, column_offsets, row_mask)
        for row_mask in (left_mask, right_mask)
    )
    product = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.lengths * right.lengths
    is_dense = pair_counts * DENSE_SPEEDUP > product.size

    dense_columns = np.flatnonzero(is_dense)
    for chunk in arrays.split_by_weight(
        np.full(len(dense_columns), max(product.shape)), WORK_CELLS
    ):
        product += (
            left.panel(dense_columns[chunk]).T @ right.panel(dense_columns[chunk])
        ).astype(np.int64)
    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in arrays.split_by_weight(pair_counts[sparse_columns], WORK_CELLS):
        repeated_columns = np.repeat(
            sparse_columns[chunk], left.lengths[sparse_columns[chunk]]
        )
        row_starts = np.repeat(
            left.rows_of(sparse_columns[chunk]) * right.height,
            right.lengths[repeated_columns],
        )
        product += np.bincount(
            row_starts + right.rows_of(repeated_columns), minlength=product.size
        ).reshape(product.shape)
    return product


class _SparseColumnMatrix:
    """Selected rows of a binary matrix in compressed sparse column (CSC) format."""

    def __init__(
        self, rows: np.ndarray, column_offsets: np.ndarray, row_mask: np.ndarray
    ) -> None:
        entry_mask = row_mask[rows]
        self.height = int(row_mask.sum())
        self.rows = (np.cumsum(row_mask) - 1)[rows[entry_mask]]
        self.offsets = arrays.lengths_to_offsets(entry_mask)[column_offsets]
        self.lengths = np.diff(self.offsets)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[arrays.spans(self.offsets[columns], self.lengths[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(columns), self.height), np.float32)
        panel[
            np.repeat(np.arange(len(columns)), self.lengths[columns]),
            self.rows_of(columns),
        ] = 1
        return panel
