"""Remove lines that duplicate an earlier line of the corpus, exactly or within a length-dependent edit distance.

Near duplicates are found with the segment-partition join of Li, Deng, Wang and Feng (Pass-Join, VLDB 2011). A short
line is indexed by its length and ``max_edits + 1`` segments. At least one segment survives the edits, so a similar
line finds it by probing a few substrings for each compatible length. Lines that share a bucket are verified with
banded edit distance. Longer lines allow more edits and need more segments, which ``line_segments`` turns into keys.
Shuffling their text once per key would be too expensive, so it is sent only to candidates from ``line_candidates``.

Only distinct lines enter the join, and one earlier match is enough to mark a line as a duplicate. Lines in skewed
buckets, such as those from one template, are therefore first compared with their neighbours in sort order. Buckets
that still hold many unmatched (``open``) short lines are split by a second lossless key, and any remaining skew is
spread over tiles. Long lines stay in the packs from that first pass, and an unmatched one is sent once to each pack
that could contain a match. None of these steps introduces false negatives.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    sequence,
    split,
    substring,
    when,
    xxhash64,
)

from starloom.llm import arrays
from starloom.llm.counting import count_keys, read_counts
from starloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    remove_lines,
    get_column_type,
)
from starloom.llm.edit_distance import TextBatch
from starloom.llm.line_candidates import find_candidate_pairs, shared_keys
from starloom.llm.line_segments import EditBudget
from starloom.operators.aggregates import union_tables, sum_where
from starloom.operators.joins import lookup_join, semi_join
from starloom.operators.ordering import Ranges, materialize_with_running_total
from starloom.scratch import materialize, materialize_with_ids, stores_only_its_result

TILE_LINES = 256
TILE_CHARS = 1 << 20
CROWDED_PARTS = 2
SPLIT_DEPTH = 3
BATCHES_PER_BLOCK = 4
TILES_PER_BATCH = 4
ROW_CHARS = 256
PAIRS_AT_ONCE = 1 << 18
TRIES_GROWTH = 8


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, per_chars: int = 40
) -> DataFrame:
    """Remove the lines reported by ``repeated_lines`` from ``docs``. Every row is kept, even if its text becomes empty.

    Null and empty texts, blank lines and all other columns, regardless of name, are left unchanged.
    """
    duplicates = repeated_lines(docs, max_edits, min_length, per_chars)
    return remove_lines(
        docs,
        duplicates.groupBy("document").agg(
            collect_set("line_no").alias("line_numbers")
        ),
    )


@stores_only_its_result
def repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, per_chars: int = 40
) -> DataFrame:
    """Find exact and near duplicates of earlier lines, measuring edit distance in code points.

    Two lines may differ by ``max_edits`` per ``per_chars`` code points of the longer line, rounded down, with a
    minimum of ``max_edits``. With the defaults, that is 5% of a paragraph of any length.

    Lines shorter than ``min_length`` only match exactly, blank lines never match, and long lines are compared in
    full. The result has ``document``, ``doc_id``, a zero-based ``line_no`` and an ``exact`` flag.

    Lines are ordered by document id (nulls last), then by line number. Texts with the same id are ordered by hash,
    and rows with the same id and text count as one document. Null and empty texts have no lines. Other columns are
    ignored. Empty input produces an empty result.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length")
    if per_chars <= max_edits:
        raise ValueError("per_chars must be greater than max_edits")
    budget = EditBudget(max_edits, per_chars)
    lines = _distinct_lines(docs, budget, min_length)
    exact_duplicates = lines.filter(isnull("length")).select("place")
    short_lines, long_lines = (
        lines.filter(condition).select(
            "line_id", "place", "length", col(name).alias("line")
        )
        for name, condition in _classify_lines(budget, min_length).items()
    )
    near_duplicates = _near_repeats(
        _with_shared_keys(short_lines, budget), budget
    ).union(_long_near_repeats(long_lines, budget))
    duplicates = (
        exact_duplicates.withColumn("exact", lit(True))
        .union(near_duplicates.withColumn("exact", lit(False)))
        .distinct()
    )
    return duplicates.select(
        "place.document", "place.document.doc_id", "place.line_no", "exact"
    )


def _classify_lines(budget: EditBudget, min_length: int) -> dict[str, Column]:
    """Return predicates for lines that can pair under the base edit budget (``short``) or a larger one (``long``)."""
    length = col("length")
    min_long_length = max(min_length, budget.shortest_partner)
    return {
        "short": length.between(min_length, budget.grows_at - 1),
        "long": length >= min_long_length,
    }


def _distinct_lines(docs: DataFrame, budget: EditBudget, min_length: int) -> DataFrame:
    """Materialize the ``place`` of each exact duplicate, plus first occurrences long enough for fuzzy matching.

    Only first occurrences have a ``length``. Short and long texts use separate columns to allow column pruning.
    """
    texts = docs.select(document_key(), "text")
    schema = f"place struct<document:{get_column_type(texts, 'document')},line_no:int>, line string, length int"
    partition_key = when(isnull("line"), xxhash64("place")).otherwise(xxhash64("line"))
    line_window = Window.partitionBy("route", "line").orderBy("place")
    rank_columns = {
        "rank": rank().over(line_window),
        "number": row_number().over(line_window),
    }
    lines = (
        texts.mapInArrow(_split_lines, schema)
        .withColumn("route", partition_key)
        .withColumns(rank_columns)
    )
    lines = lines.withColumn("length", when(col("rank") == 1, col("length")))
    lines = lines.filter(
        isnull("length") | (col("number") == 1) & (col("length") >= min_length)
    )
    text_columns = (
        when(condition, col("line")).alias(name)
        for name, condition in _classify_lines(budget, min_length).items()
    )
    lines_with_ids = lines.select(
        monotonically_increasing_id().alias("line_id"), "place", "length", *text_columns
    )
    return materialize(lines_with_ids, "lines", "zstd")


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that contain a word. Duplicates within a batch are set to null to limit skew."""
    for batch in arrays.iter_bounded_batches(batches, "text"):
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        lines = doc_lines.flatten()
        line_counts = arrays.numbers(pc.list_value_length(doc_lines))
        nonblank_idx = np.flatnonzero(
            arrays.numbers(pc.match_substring_regex(lines, WORD_PATTERN.rstrip("+")))
        )
        doc_idx = arrays.parent_indices(arrays.lengths_to_offsets(line_counts))[
            nonblank_idx
        ]
        line_numbers = arrays.spans(0, line_counts)[nonblank_idx]
        sort_keys = _ranks(batch["document"])[doc_idx] << 32 | line_numbers
        encoded = lines.dictionary_encode()
        codes = arrays.numbers(encoded.indices)[nonblank_idx]
        min_sort_keys = np.full(len(lines), np.iinfo(np.int64).max)
        np.minimum.at(min_sort_keys, codes, sort_keys)
        lines = encoded.dictionary.take(
            pa.array(codes, mask=sort_keys > min_sort_keys[codes])
        )
        fields = [batch["document"].take(doc_idx), line_numbers.astype(np.int32)]
        locations = pa.StructArray.from_arrays(fields, ["document", "line_no"])
        yield pa.record_batch(
            {"place": locations, "line": lines, "length": pc.utf8_length(lines)}
        )


def _ranks(documents: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each document key."""
    fields = [
        arrays.numbers(field.cast(pa.int64()).fill_null(0))
        for field in documents.flatten()
    ]
    return np.unique(np.column_stack(fields), axis=0, return_inverse=True)[1].ravel()


def _enumerate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """List the probes as tuples of how much shorter the indexed line is, the segment index and the segment's shift.

    At least one intact segment has no more edits than segments on either side of it, which bounds its shift.
    Probes with zero length difference and zero shift are the line's own segments.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _probe_key(length_diff: int, segment: int, shift: int, n_segments: int) -> Column:
    length = col("length") - length_diff
    start, end = (
        floor(length * boundary / n_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    return xxhash64(
        length, lit(segment), substring("line", start + shift + 1, end - start)
    )


@stores_only_its_result
def _with_shared_keys(lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Keep the distinct short ``lines`` that share a bucket with another line, and attach their ``keys``.

    Most lines share no bucket. They are filtered out by hash before any text is shuffled to a bucket.
    """
    hashes = array(
        *(
            _probe_key(*probe, budget.edits + 1)
            for probe in _enumerate_probes(budget.edits)
        )
    ).alias("hashes")
    blocks = lines.select("line_id", hashes).mapInArrow(
        _to_blocks, "line_ids binary, hashes binary, n_keys long"
    )
    blocks = materialize_with_ids(blocks, "block")
    key_count = blocks.agg(F.sum("n_keys")).first()[0] or 0
    counts = count_keys(
        blocks,
        lambda block: (arrays.from_binary(block["hashes"], np.uint64)[0], True),
        key_count,
    )

    def extract_shared(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        return _extract_shared_key_lines(block, key_counts, budget)

    schema = "line_id long, keys array<struct<key:long,indexed:boolean>>"
    return lines.join(
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(extract_shared, schema),
        "line_id",
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize the line ids and hashes of several batches into a single row, along with their key count."""
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        lines = pa.Table.from_batches(block_batches)
        line_ids = arrays.numbers(lines["line_id"])
        hashes = arrays.from_lists(lines["hashes"])[0]
        yield pa.record_batch(
            {
                "line_ids": [line_ids.tobytes()],
                "hashes": [hashes.tobytes()],
                "n_keys": [len(hashes)],
            }
        )


def _extract_shared_key_lines(
    block: pa.Table, key_counts: pa.Table, budget: EditBudget
) -> pa.Table:
    line_ids = arrays.from_binary(block["line_ids"], np.int64)[0]
    hashes = arrays.from_binary(block["hashes"], np.uint64)[0]
    is_own_segment = [
        length_diff == shift == 0
        for length_diff, _, shift in _enumerate_probes(budget.edits)
    ]
    line_idx = np.repeat(np.arange(len(line_ids)), len(is_own_segment))
    is_indexed = np.tile(is_own_segment, len(line_ids))
    key_idx, _, totals = read_counts(hashes, key_counts)
    shared_idx = np.flatnonzero(totals[key_idx] > 1)
    # A repetitive line can produce the same key many times. Deduplicate by (line, key, indexed), keeping line order.
    entries = (
        line_idx[shared_idx] << 32
        | key_idx[shared_idx].astype(np.int64) << 1
        | is_indexed[shared_idx]
    )
    shared_idx = shared_idx[np.unique(entries, return_index=True)[1]]
    n_shared = np.bincount(line_idx[shared_idx], minlength=len(line_ids))
    keys = pa.StructArray.from_arrays(
        [hashes[shared_idx].view(np.int64), is_indexed[shared_idx]], ["key", "indexed"]
    )
    columns = {
        "line_id": line_ids,
        "keys": arrays.to_lists(keys, arrays.lengths_to_offsets(n_shared)),
    }
    return pa.table(columns).filter(n_shared > 0)


@stores_only_its_result
def _near_repeats(lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Return the ``place`` of each distinct short line that nearly matches an earlier one, possibly more than once."""
    entries = _filter_shared_buckets(
        lines.select("line_id", "length", inline("keys"), lit(True).alias("open"))
    )
    matches = []
    is_skewed = col("open_parts") > CROWDED_PARTS
    if not entries.filter(is_skewed).isEmpty():
        skewed_lines = lines.drop("keys").join(
            entries.filter(is_skewed), "line_id", "left_semi"
        )
        matches.append(
            _match_within_packs(_assign_packs(skewed_lines, "length", "line"), budget)
        )
        entries = _filter_shared_buckets(
            entries.join(matches[0], "line_id", "left").withColumn(
                "open", isnull("place")
            )
        )
    for depth in range(SPLIT_DEPTH):
        if entries.filter(is_skewed).isEmpty():
            break
        split_entries = _split_by_alphabet(
            entries.filter(is_skewed), lines, budget.edits, depth
        )
        entries = entries.filter(~is_skewed).unionByName(
            _filter_shared_buckets(split_entries)
        )
    return union_tables(
        [*matches, _match_within_buckets(entries, lines, budget)]
    ).select("place")


@stores_only_its_result
def _long_near_repeats(lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Return the ``place`` of each near duplicate among distinct ``lines``, for pairs above the base edit budget."""
    if lines.isEmpty():
        return lines.select("place")
    sort_key = coalesce("place.document.doc_id", lit(np.iinfo(np.int64).max))
    shared = shared_keys(lines.withColumn("turn", sort_key), budget)
    families = materialize(shared.select("block", inline("crowded")), "families")
    skewed_lines = materialize(
        semi_join(lines, families, "line_id").join(families, "line_id"), "crowded"
    )
    skewed_lines = _assign_packs(skewed_lines, "family", "length", "line_id")
    matches = _match_within_packs(skewed_lines, budget)
    packed_lines = (
        skewed_lines.drop("place")
        .join(matches, "line_id", "left")
        .withColumn("open", isnull("place"))
    )
    pairs = materialize(find_candidate_pairs(shared, packed_lines, budget), "pairs")
    return matches.union(
        _match_candidate_packs(pairs, lines, skewed_lines, budget)
    ).select("place")


def _match_candidate_packs(
    pairs: DataFrame, lines: DataFrame, crowded: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return the lines with a match in their candidate packs. Each tile holds a pack and as many probe lines as fit."""
    lengths = lines.select("line_id", "length")
    row_size = col("length") + ROW_CHARS
    pairs = lookup_join(pairs, lengths, "line_id", "inner")
    tile_counts = pairs.groupBy("pack").agg(
        ceil(F.sum(row_size) / TILE_CHARS).alias("parts")
    )
    probe_side = lookup_join(pairs, tile_counts, "pack", "inner")
    probe_side = probe_side.select(
        "line_id",
        "length",
        xxhash64("pack", pmod(F.hash("line_id"), "parts")).alias("asks"),
    )
    pack_members = lengths.withColumn("pack", col("line_id")).union(
        crowded.select("line_id", "length", "pack")
    )
    build_side = pack_members.join(tile_counts, "pack").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    build_side = build_side.select(
        "line_id", "length", xxhash64("pack", "part").alias("offers")
    )
    assignments = materialize(
        probe_side.unionByName(build_side, allowMissingColumns=True), "seats"
    )
    batch_count = (assignments.agg(F.sum(row_size)).first()[0] or 0) // (
        TILES_PER_BATCH * TILE_CHARS
    ) + 1
    batch_id = pmod(coalesce("asks", "offers"), lit(batch_count))
    return _verify_tile_assignments(
        assignments.withColumn("batch", batch_id),
        semi_join(lines, assignments, "line_id"),
        budget,
    )


def _line_weight() -> Column:
    return greatest("length", lit(TILE_CHARS // TILE_LINES))


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Materialize the entries of buckets that can yield a match, with partition counts for all and unmatched lines.

    Similar lines share several keys, so buckets with the same min and max line id are grouped into one ``family``.
    """
    entries = entries.select("key", "line_id", "length", "indexed", "open")
    partition_counts = (
        least(
            count_if(condition), ceil(sum_where(_line_weight(), condition) / TILE_CHARS)
        ).alias(name)
        for name, condition in (("parts", lit(True)), ("open_parts", col("open")))
    )
    can_match = (
        bool_or("indexed") & bool_or("open") & (F.min("line_id") < F.max("line_id"))
    )
    family = F.hash(F.min("line_id"), F.max("line_id")).alias("family")
    buckets = entries.groupBy("key").agg(
        *partition_counts, family, can_match.alias("useful")
    )
    return materialize(
        lookup_join(entries, buckets.filter("useful").drop("useful"), "key", "inner"),
        "buckets",
    )


def _assign_packs(lines: DataFrame, *order: str) -> DataFrame:
    """Materialize lines and assign each a ``pack``: a tile-sized sorted range whose id, unlike line ids, is negative."""
    with_totals = materialize_with_running_total(
        lines, "through", _line_weight(), Ranges.sample(lines, list(order))
    )
    return with_totals.withColumn("pack", -1 - floor(col("through") / TILE_CHARS))


def _match_within_packs(packed_lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Materialize the lines that match an earlier line in their own pack."""
    assignment_columns = {
        "batch": floor(col("pack") / TILES_PER_BATCH),
        "asks": array("pack"),
        "offers": array("pack"),
    }
    return materialize(
        _verify_batches(packed_lines.withColumns(assignment_columns), budget), "settled"
    )


def _match_within_buckets(
    entries: DataFrame, lines: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return the previously unmatched lines that have a match in one of their buckets.

    Each tile pairs a partition of a bucket's unmatched lines with a partition of all its lines. Corresponding tiles
    of a family go to the same batch, which receives each line's text only once.
    """
    total_weight = entries.agg(
        F.sum(
            _line_weight()
            * (col("open_parts") + col("open").cast("int") * (col("parts") - 1))
        )
    )
    batch_count = (total_weight.first()[0] or 0) // (2 * TILE_CHARS) + 1

    def assign_tiles(df: DataFrame, is_probe: bool) -> DataFrame:
        other_partition = explode(
            sequence(lit(0), col("parts" if is_probe else "open_parts") - 1)
        ).alias("other")
        own_partition = pmod(xxhash64("line_id"), "open_parts" if is_probe else "parts")
        tile_coords = (own_partition, "other") if is_probe else ("other", own_partition)
        batch_id = pmod(xxhash64("family", *tile_coords), lit(batch_count)).alias(
            "batch"
        )
        tile_id = xxhash64("key", *tile_coords).alias("asks" if is_probe else "offers")
        return df.select("*", other_partition).select("line_id", batch_id, tile_id)

    assignments = assign_tiles(entries.filter("open"), is_probe=True).unionByName(
        assign_tiles(entries, is_probe=False), allowMissingColumns=True
    )
    return _verify_tile_assignments(assignments, lines, budget)


def _verify_tile_assignments(
    assignments: DataFrame, lines: DataFrame, budget: EditBudget
) -> DataFrame:
    line_tiles = assignments.groupBy("line_id", "batch").agg(
        *(collect_set(side).alias(side) for side in ("asks", "offers"))
    )
    return _verify_batches(
        lookup_join(
            line_tiles, lines.select("line_id", "place", "line"), "line_id", "inner"
        ),
        budget,
    )


def _verify_batches(assigned_lines: DataFrame, budget: EditBudget) -> DataFrame:
    def verify(tiles: pa.Table) -> pa.Table:
        return _verify_tiles(tiles, budget)

    return assigned_lines.groupBy("batch").applyInArrow(
        verify, f"line_id long, place {get_column_type(assigned_lines, 'place')}"
    )


def _split_by_alphabet(
    entries: DataFrame, lines: DataFrame, max_edits: int, depth: int
) -> DataFrame:
    """Extend each entry's key with its line's subsequence in each of ``2 * max_edits + 1`` character classes.

    An edit affects at most two characters, so similar lines agree on at least one of those subsequences.
    """
    n_classes = 2 * max_edits + 1

    def get_char_class(code_point: Column) -> Column:
        """Spread consecutive code points, such as digits, over all classes, with a different mapping at each depth."""
        return (code_point + depth * floor(code_point / n_classes)) % n_classes

    def hash_subsequence(class_id: int) -> Column:
        subsequence = F.filter(
            "characters",
            lambda character: get_char_class(F.ascii(character)) == class_id,
        )
        return xxhash64(lit(class_id), subsequence)

    skewed_lines = lines.join(entries, "line_id", "left_semi").select(
        "line_id", split("line", "").alias("characters")
    )
    subkeys = skewed_lines.select(
        "line_id",
        explode(array(*map(hash_subsequence, range(n_classes)))).alias("remainder"),
    )
    return entries.join(subkeys, "line_id").withColumn(
        "key", xxhash64("key", "remainder")
    )


def _verify_tiles(tiles: pa.Table, budget: EditBudget) -> pa.Table:
    """Compare each tile's probe lines (``asks``) with its earlier build lines (``offers``) until a match is found."""
    sort_keys = tiles.select(["place"]).flatten().flatten()
    tiles = tiles.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    texts = TextBatch(arrays.whole(tiles["line"]))
    n_lines = len(tiles)
    (probe_keys, probe_offsets), (build_keys, build_offsets) = arrays.from_lists(
        tiles["asks"]
    ), arrays.from_lists(tiles["offers"])
    encoded_keys = (
        np.unique(np.concatenate([probe_keys, build_keys]), return_inverse=True)[1]
        * n_lines
    )
    probe_keys, build_index = encoded_keys[: len(probe_keys)], np.sort(
        encoded_keys[len(probe_keys) :] + arrays.parent_indices(build_offsets)
    )
    probe_rows = arrays.parent_indices(probe_offsets)
    build_rows = build_index % n_lines
    build_starts = np.searchsorted(build_index, probe_keys)
    n_earlier = np.searchsorted(build_index, probe_keys + probe_rows) - build_starts
    is_duplicate = np.zeros(n_lines, bool)
    for chunk in arrays.split_by_weight(n_earlier, PAIRS_AT_ONCE):
        pair_counts = n_earlier[chunk] * ~is_duplicate[probe_rows[chunk]]
        later = np.repeat(probe_rows[chunk], pair_counts)
        earlier = build_rows[arrays.spans(build_starts[chunk], pair_counts)]
        is_duplicate |= _has_near_match(texts, later, earlier, budget.of(texts.lengths))
    return tiles.select(["line_id", "place"]).filter(is_duplicate)


def _has_near_match(
    texts: TextBatch, later: np.ndarray, earlier: np.ndarray, edit_limits: np.ndarray
) -> np.ndarray:
    """Return whether each text nearly matches a candidate. Checks one candidate first, then growing batches."""
    is_candidate = texts.may_be_within(
        later, earlier, np.maximum(edit_limits[later], edit_limits[earlier])
    )
    later, earlier = np.divmod(
        np.unique(later[is_candidate] * len(edit_limits) + earlier[is_candidate]),
        len(edit_limits),
    )
    ranks = arrays.spans(0, np.diff(arrays.runs(later)))
    rank_limit = 1
    has_match = np.zeros(len(edit_limits), bool)
    while len(later):
        left = later[ranks < rank_limit]
        right = earlier[ranks < rank_limit]
        has_match[
            left[
                texts.within(
                    left, right, np.maximum(edit_limits[left], edit_limits[right])
                )
            ]
        ] = True
        is_pending = (ranks >= rank_limit) & ~has_match[later]
        later = later[is_pending]
        earlier = earlier[is_pending]
        ranks = ranks[is_pending]
        rank_limit = rank_limit * TRIES_GROWTH
    return has_match
