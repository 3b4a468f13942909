"""Generate candidate pairs of long lines for alignment, without shuffling any text into buckets.

Each line has a key for every few characters, and chance collisions grow with the corpus. Keys are therefore first
shuffled at about four bytes each, including the line index, and only shared keys are returned. Lines are bucketed by
those keys with their length and character histogram, which prune nearly all chance collisions of medium-length lines.
Very long lines have similar histograms, but must match on several keys. None of the three filters drops a similar pair.

Lines that share a template or a passage pass these filters for nearly all pairs. These hot-key (``crowded``) lines
are therefore indexed in groups called packs: a probe returns the packs that may contain a match, not individual lines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.edit_distance import (
    HISTOGRAM_BINS,
    histogram_distances,
    build_histograms,
)
from starloom.llm.line_segments import EditBudget, compute_anchor_keys, encode_symbols
from starloom.scratch import materialize, stores_only_its_result

CHARS_PER_KEY = 3
SPARE_KEY_BITS = 7
LINE_BITS = 14
TAG_BITS = LINE_BITS + 1
LOW_BITS = 32 - TAG_BITS
CACHED_CHARS = 1 << 18
KEYS_PER_RANGE = 1 << 20
ENTRIES_PER_RANGE = 1 << 17
MIN_RANGES = 16
OFFERS_PER_TILE = 2048
MAX_PAIRS_PER_BATCH = 1 << 16

# A key is hot if it occurs in more than HOT_KEY_LINES lines. A line is hot if at least HOT_KEY_FRACTION of its keys
# are hot, or if its hot anchors reach both HOT_KEY_ANCHORS and half the number required for a match.
HOT_KEY_LINES = 16
HOT_KEY_FRACTION = 0.125
HOT_KEY_ANCHORS = 4

REQUEST_SCHEMA = (
    "block long, range long, high binary, repeats binary, low binary, profiles binary"
)
RESPONSE_SCHEMA = "block long, keys binary, tags binary, totals binary, profiles binary"

ASKS, OFFERS = 1, 2
SHARED_KEY_DTYPE = np.dtype(
    [("key", "i8"), ("line", "u2"), ("anchors", "u1"), ("tiles", "i4")]
)
PROFILE_DTYPE = np.dtype(
    [
        ("line_id", "i8"),
        ("pack", "i8"),
        ("turn", "i8"),
        ("length", "i4"),
        ("needed", "i4"),
        ("histogram", "u1", HISTOGRAM_BINS),
    ]
)
ENTRY_DTYPE = np.dtype(
    [
        ("tile", "u4"),
        ("anchors", "u1"),
        ("role", "u1"),
        ("profile", f"V{PROFILE_DTYPE.itemsize}"),
    ]
)


@stores_only_its_result
def shared_keys(lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Return the keys that may yield a match and the hot (``crowded``) lines for each ``block`` of distinct lines.

    A hot line's ``family`` is its minimum hot key, which similar lines tend to share.
    """
    key_count = (lines.agg(F.sum("length")).first()[0] or 0) // CHARS_PER_KEY
    key_bits = min(key_count.bit_length() + SPARE_KEY_BITS, 62 - LINE_BITS)
    range_count = max(key_count // KEYS_PER_RANGE + 1, MIN_RANGES)
    range_width = (1 << key_bits) // range_count + 1

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_bounded_batches(batches, "line"):
            for start in range(0, len(batch), 1 << LINE_BITS):
                yield _build_key_requests(
                    batch.slice(start, 1 << LINE_BITS), budget, key_bits, range_width
                )

    requests = lines.select("line_id", "turn", "line").mapInArrow(
        build_requests, REQUEST_SCHEMA
    )
    responses = materialize(
        requests.groupBy("range").applyInArrow(
            _aggregate_key_requests, RESPONSE_SCHEMA
        ),
        "shared-keys",
        "zstd",
    )
    schema = "block long, shared binary, profiles binary, n_keys long, crowded array<struct<line_id:long,family:long>>"
    return responses.groupBy("block").applyInArrow(_summarize_responses, schema)


def find_candidate_pairs(
    block_keys: DataFrame, pack_assignments: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return (``line_id``, ``pack``) pairs covering each open line's matches in other packs, up to its own ``turn``.

    ``pack_assignments`` lists the hot lines with their negative ``pack`` id and an ``open`` flag, set if the line
    probes for matches. Every other line is open and forms a singleton pack keyed by its own id.
    """
    range_count = max(
        (block_keys.agg(F.sum("n_keys")).first()[0] or 0) // ENTRIES_PER_RANGE + 1,
        MIN_RANGES,
    )

    def build_entries(block: pa.Table, hot_lines: pa.Table) -> pa.Table:
        return _build_tile_entries(block, hot_lines, range_count)

    def find_candidates(entries: pa.Table) -> pa.Table:
        return _find_tile_candidates(
            arrays.from_binary(entries["entries"], ENTRY_DTYPE)[0], budget
        )

    pack_assignments = pack_assignments.select("block", "line_id", "pack", "open")
    blocks = (
        block_keys.drop("crowded")
        .groupBy("block")
        .cogroup(pack_assignments.groupBy("block"))
    )
    entries = blocks.applyInArrow(build_entries, "range long, entries binary")
    candidates = entries.groupBy("range").applyInArrow(
        find_candidates, "line_id long, pack long, anchors long, needed long"
    )
    pairs = candidates.groupBy("line_id", "pack").agg(
        (F.sum("anchors") >= F.min("needed")).alias("enough")
    )
    return pairs.filter("enough").drop("enough")


def _iter_tagged_keys(
    texts: pa.Array, budget: EditBudget, key_bits: int
) -> Iterator[np.ndarray]:
    """Yield truncated keys, each bit-packed with a tag (line index and indexed flag), one chunk of lines at a time."""
    for chunk in arrays.split_by_weight(
        arrays.numbers(pc.binary_length(texts)), CACHED_CHARS
    ):
        line_indices, hashes, is_indexed = compute_anchor_keys(texts[chunk], budget)
        yield (
            (hashes >> 64 - key_bits).view(np.int64) << LINE_BITS
            | line_indices + chunk.start
        ) << 1 | is_indexed


def _build_key_requests(
    block: pa.RecordBatch, budget: EditBudget, key_bits: int, range_width: int
) -> pa.RecordBatch:
    """Build one row of tagged keys per key range, deduplicated per line. One row also holds the line profiles.

    The low 32 bits are stored raw and the high bits are run-length encoded. A line's anchors with the same key count
    once, so its required anchor count is reduced by the number of duplicates.
    """
    line_ids = arrays.numbers(block["line_id"])
    tagged_keys = np.concatenate(
        list(_iter_tagged_keys(block["line"], budget, key_bits))
    )
    tagged_keys.sort()
    is_last = np.append(tagged_keys[1:] ^ tagged_keys[:-1] > 1, True)
    duplicate_anchors = np.bincount(
        tagged_keys[~is_last] & (1 << TAG_BITS) - 1, minlength=2 * len(block)
    )[1::2]
    tagged_keys = tagged_keys[is_last]
    bounds = np.arange(0, (1 << key_bits) + range_width, range_width) << TAG_BITS
    offsets = np.searchsorted(tagged_keys, bounds)
    ranges = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[ranges], len(tagged_keys))
    is_run_start = np.ones(len(tagged_keys) + 1, bool)
    is_run_start[1:-1] = tagged_keys[1:] ^ tagged_keys[:-1] >= 1 << 32
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_starts, offsets)

    symbols, symbol_offsets = encode_symbols(block["line"])
    lengths = np.diff(symbol_offsets)
    ranks = arrays.numbers(block["turn"])
    required_anchors = np.maximum(
        budget.segments(lengths) - budget.of(lengths) - duplicate_anchors, 1
    )
    profiles = np.rec.fromarrays(
        [
            line_ids,
            line_ids,
            ranks,
            lengths,
            required_anchors,
            build_histograms(symbols, symbol_offsets),
        ],
        PROFILE_DTYPE,
    )
    profile_payloads = [None] * len(ranges)
    profile_payloads[(tagged_keys[-1] >> TAG_BITS) % len(ranges)] = _compress_profiles(
        profiles
    )
    return pa.record_batch(
        {
            "block": np.full(len(ranges), line_ids[0]),
            "range": ranges,
            "high": _delta_encode(tagged_keys[run_starts[:-1]] >> 32, run_offsets),
            "repeats": arrays.to_varints(np.diff(run_starts), run_offsets),
            "low": arrays.to_binary(tagged_keys.astype(np.uint32), offsets),
            "profiles": profile_payloads,
        }
    )


def _compress_profiles(profiles: np.ndarray) -> bytes:
    """Compress profiles with zstd, first transposing them into byte planes for a better compression ratio."""
    planes = profiles.view(np.uint8).reshape(-1, PROFILE_DTYPE.itemsize).T.tobytes()
    return len(planes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_profiles(data: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd"), np.uint8
    )
    return planes.reshape(PROFILE_DTYPE.itemsize, -1).T.flatten().view(PROFILE_DTYPE)


def _delta_encode(keys: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode non-empty lists of ascending keys as varints."""
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return arrays.to_varints(deltas, offsets)


def _delta_decode(column: pa.ChunkedArray) -> np.ndarray:
    """Decode keys encoded by ``_delta_encode``."""
    deltas, offsets = arrays.from_varints(column)
    deltas[offsets[1:-1]] -= arrays.list_sums(deltas, offsets)[:-1]
    return np.cumsum(deltas)


def _build_key_prefilter(keys: np.ndarray) -> np.ndarray:
    """Build a bitmap over the low bits of ``keys`` that rejects most other keys without a search."""
    bitmap = np.zeros(8 << len(keys).bit_length(), bool)
    bitmap[keys & len(bitmap) - 1] = True
    return bitmap


def _search_sorted_keys(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in ``sorted_keys`` and their positions there."""
    positions = np.searchsorted(sorted_keys, keys)
    matched = np.flatnonzero(np.append(sorted_keys, -1)[positions] == keys)
    return matched, positions[matched]


def _aggregate_key_requests(questions: pa.Table) -> pa.Table:
    """Return each block's keys that occur in multiple lines and are indexed in at least one, with line counts."""
    (low, offsets), high = (
        arrays.from_binary(questions["low"], np.uint32),
        _delta_decode(questions["high"]) << LOW_BITS,
    )
    base_key, (run_lengths, _) = high.min(), arrays.from_varints(questions["repeats"])
    keys = np.repeat((high - base_key).astype(np.uint32), run_lengths) | low >> TAG_BITS
    sorted_keys = np.sort(keys << 1 | low & 1)
    duplicates = sorted_keys[1:][sorted_keys[1:] ^ sorted_keys[:-1] < 2]
    run_offsets = arrays.runs(duplicates >> 1)
    last_in_run = duplicates[run_offsets[1:] - 1]
    join_keys = last_in_run[last_in_run & 1 == 1] >> 1
    totals = np.diff(run_offsets)[last_in_run & 1 == 1] + 1
    prefilter = _build_key_prefilter(join_keys)
    candidates = np.flatnonzero(prefilter.take(keys & len(prefilter) - 1))
    matched, positions = _search_sorted_keys(keys[candidates], join_keys)
    match_offsets = np.searchsorted(candidates[matched], offsets)
    rows = np.flatnonzero(np.diff(match_offsets))
    match_offsets = np.append(match_offsets[rows], len(positions))
    responses = {
        "block": questions["block"].take(rows),
        "keys": _delta_encode(
            join_keys[positions].astype(np.int64) + base_key, match_offsets
        ),
        "tags": arrays.to_binary(
            low[candidates[matched]].astype(np.uint16) & (1 << TAG_BITS) - 1,
            match_offsets,
        ),
        "totals": arrays.to_varints(totals[positions], match_offsets),
    }
    profile_rows = questions.select(["block", "profiles"]).drop_null()
    return pa.concat_tables(
        [pa.table(responses), profile_rows], promote_options="default"
    )


def _summarize_responses(answers: pa.Table) -> pa.Table:
    profiles = _decompress_profiles(answers["profiles"].drop_null()[0].as_py())
    key_rows = answers.drop("profiles").drop_null()
    keys = _delta_decode(key_rows["keys"])
    totals = arrays.from_varints(key_rows["totals"])[0]
    line_indices, anchors = np.divmod(
        arrays.from_binary(key_rows["tags"], np.uint16)[0], 2
    )
    line_ids = profiles["line_id"]
    lengths = profiles["length"]
    required_anchors = profiles["needed"]

    is_hot_key = totals > HOT_KEY_LINES
    hot_key_counts = np.bincount(line_indices[is_hot_key], minlength=len(profiles))
    hot_anchor_counts = np.bincount(
        line_indices[is_hot_key & (anchors > 0)], minlength=len(profiles)
    )
    is_hot_line = hot_key_counts * CHARS_PER_KEY >= HOT_KEY_FRACTION * lengths
    is_hot_line |= hot_anchor_counts >= np.maximum(
        required_anchors // 2, HOT_KEY_ANCHORS
    )
    min_hot_keys = np.full(len(profiles), np.iinfo(np.int64).max)
    np.minimum.at(min_hot_keys, line_indices[is_hot_key], keys[is_hot_key])
    hot_lines = pa.StructArray.from_arrays(
        [line_ids[is_hot_line], min_hot_keys[is_hot_line]], ["line_id", "family"]
    )

    # If hot anchors alone cannot reach the required count, assume they match and find candidates by the other anchors.
    skip_hot_anchors = hot_anchor_counts < required_anchors
    anchors[is_hot_key & skip_hot_anchors[line_indices]] = 0
    required_anchors -= hot_anchor_counts * skip_hot_anchors
    key_records = np.rec.fromarrays(
        [keys, line_indices, anchors, (totals - 1) // OFFERS_PER_TILE + 1],
        SHARED_KEY_DTYPE,
    )
    return pa.table(
        {
            "block": answers["block"][:1],
            "shared": [key_records.tobytes()],
            "profiles": [profiles.tobytes()],
            "n_keys": [len(key_records)],
            "crowded": arrays.to_lists(hot_lines, [0, len(hot_lines)]),
        }
    )


def _build_tile_entries(
    block: pa.Table, hot_lines: pa.Table, range_count: int
) -> pa.Table:
    """Salt each key into tiles. A line is on the build side of one tile, chosen by pack; open lines probe them all."""
    key_records = arrays.from_binary(block["shared"], SHARED_KEY_DTYPE)[0]
    profiles = arrays.from_binary(block["profiles"], PROFILE_DTYPE)[0].copy()
    id_order = np.argsort(profiles["line_id"])
    is_probe = np.ones(len(profiles), bool)
    packed = id_order[
        np.searchsorted(
            profiles["line_id"][id_order], arrays.numbers(hot_lines["line_id"])
        )
    ]
    profiles["pack"][packed], is_probe[packed] = arrays.numbers(
        hot_lines["pack"]
    ), arrays.numbers(hot_lines["open"])
    is_probe = is_probe[key_records["line"]]
    build_salts = (arrays.mix64(profiles["pack"].astype(np.uint64)) >> 1).view(
        np.int64
    )[key_records["line"]] % key_records["tiles"]
    replica_counts = np.where(is_probe, key_records["tiles"], 1)
    key_indices = arrays.parent_indices(arrays.lengths_to_offsets(replica_counts))
    salts = arrays.spans(np.where(is_probe, 0, build_salts), replica_counts)
    tiles = arrays.mix64(
        arrays.mix64(key_records["key"][key_indices].view(np.uint64))
        + salts.view(np.uint64)
    )
    ranges = (tiles >> 32).view(np.int64) % range_count
    order = np.argsort(ranges)
    key_indices = key_indices[order]
    offsets = arrays.runs(ranges[order])
    roles = ASKS * is_probe[key_indices] + OFFERS * (
        salts[order] == build_salts[key_indices]
    )
    entry_profiles = profiles.view(ENTRY_DTYPE["profile"])[
        key_records["line"][key_indices]
    ]
    entries = np.rec.fromarrays(
        [
            tiles[order].astype(np.uint32),
            key_records["anchors"][key_indices],
            roles,
            entry_profiles,
        ],
        ENTRY_DTYPE,
    )
    packed = arrays.to_binary(
        np.frombuffer(entries.tobytes(), np.uint8), offsets * ENTRY_DTYPE.itemsize
    )
    return pa.table({"range": ranges[order][offsets[:-1]], "entries": packed})


def _find_tile_candidates(entries: np.ndarray, budget: EditBudget) -> pa.Table:
    """Find each tile's line-pack pairs that pass the length and histogram filters, with the longer line's anchor count.

    Build-side lines with the same pack and length are collapsed into one entry. It uses one representative's
    histogram, and the filter is relaxed by the maximum distance from that histogram to the others in the group.
    """
    profiles = entries["profile"].copy().view(PROFILE_DTYPE)
    sort_keys = entries["tile"].astype(np.int64) << 31 | profiles["length"]
    roles = entries["role"].copy()
    line_ids, packs, ranks, lengths, required_anchors, histograms = (
        profiles[name].copy() for name in PROFILE_DTYPE.names
    )
    anchors = entries["anchors"].astype(np.int64)
    max_edits = budget.of(lengths.astype(np.int64))
    order = np.argsort(sort_keys)
    order = order[
        np.argsort(
            arrays.parent_indices(arrays.runs(sort_keys[order])) << 32
            | packs[order] & 0xFFFFFFFF,
            kind="stable",
        )
    ]
    probe_rows = order[roles[order] & ASKS > 0]
    build_rows = order[roles[order] & OFFERS > 0]
    group_starts = np.flatnonzero(
        np.diff(sort_keys[build_rows], prepend=-1)
        | np.diff(packs[build_rows], prepend=0)
    )
    representatives = build_rows[group_starts]
    member_distances = histogram_distances(
        histograms,
        build_rows,
        np.repeat(representatives, np.diff(group_starts, append=len(build_rows))),
    )
    group_radii = np.maximum.reduceat(member_distances, group_starts)
    group_anchors = np.maximum.reduceat(anchors[build_rows], group_starts)
    group_ranks = np.minimum.reduceat(ranks[build_rows], group_starts)
    group_required = np.minimum.reduceat(required_anchors[build_rows], group_starts)

    candidates = [np.zeros((4, 0), np.int64)]
    sides = (
        probe_rows,
        representatives,
        anchors[probe_rows],
        required_anchors[probe_rows],
    ), (representatives, probe_rows, group_anchors, group_required)
    for side_rows, other_rows, side_anchors, side_required in sides:
        indexed = np.flatnonzero(side_anchors)
        window_starts = np.searchsorted(
            sort_keys[other_rows], (sort_keys - max_edits)[side_rows[indexed]]
        )
        window_sizes = (
            np.searchsorted(
                sort_keys[other_rows], sort_keys[side_rows[indexed]], "right"
            )
            - window_starts
        )
        for chunk in arrays.split_by_weight(window_sizes, MAX_PAIRS_PER_BATCH):
            longer = np.repeat(indexed[chunk], window_sizes[chunk])
            shorter = arrays.spans(window_starts[chunk], window_sizes[chunk])
            probe_idx, group_idx = (
                (probe_rows[longer], shorter)
                if side_rows is probe_rows
                else (probe_rows[shorter], longer)
            )
            is_eligible = (group_ranks[group_idx] <= ranks[probe_idx]) & (
                packs[representatives[group_idx]] != packs[probe_idx]
            )
            longer = longer[is_eligible]
            probe_idx = probe_idx[is_eligible]
            group_idx = group_idx[is_eligible]
            distances = histogram_distances(
                histograms, probe_idx, representatives[group_idx]
            ) + np.abs(lengths[probe_idx] - lengths[representatives[group_idx]])
            within_budget = (
                distances - group_radii[group_idx] <= 2 * max_edits[side_rows[longer]]
            )
            longer = longer[within_budget]
            probe_idx = probe_idx[within_budget]
            build_idx = representatives[group_idx[within_budget]]
            candidates.append(
                _aggregate_candidates(
                    np.stack(
                        [
                            line_ids[probe_idx],
                            packs[build_idx],
                            side_anchors[longer],
                            side_required[longer],
                        ]
                    )
                )
            )
    return pa.table(
        list(_aggregate_candidates(np.concatenate(candidates, axis=1))),
        names=["line_id", "pack", "anchors", "needed"],
    )


def _aggregate_candidates(candidates: np.ndarray) -> np.ndarray:
    """Group candidates by line and pack, summing matched anchors and taking the minimum required count."""
    line_ids, packs, anchors, required_anchors = candidates[
        :, np.lexsort(candidates[:2])
    ]
    starts = np.flatnonzero(np.diff(line_ids, prepend=-1) | np.diff(packs, prepend=0))
    return np.stack(
        [
            line_ids[starts],
            packs[starts],
            np.add.reduceat(anchors, starts),
            np.minimum.reduceat(required_anchors, starts),
        ]
    )
