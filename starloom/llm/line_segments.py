"""Generate join keys that similar lines are guaranteed to share under a length-dependent edit budget.

The longer line is split into more segments than its edit budget, so the extra segments appear intact in the other
line. Probing every segment at every shift and length would be cubic in the number of edits. Instead, each segment is
represented by its anchor, a fixed-size substring of minimum rank (a minimizer), and a line probes only with
substrings that could be an anchor. Keys also include a bucketed length and position; each anchor is indexed under
every bucket reachable within the edit budget.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import arrays

ANCHOR_CHARS = 14
WORD_CHARS, RANK_CHARS = 8, 4
MAX_WINDOW = 127
EDITS_PER_SPARE_SEGMENT = 9
CELL_BUDGETS = 4
LINE_LENGTH_BOUND = 1 << 31
LENGTH_CLASSES = np.unique([5**power // 4**power for power in range(100)])


@dataclass(frozen=True)
class EditBudget:
    """Edit distance threshold: ``edits`` per ``per_chars`` code points of the longer line, and at least ``edits``."""

    edits: int
    per_chars: int

    def of(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a pair whose longer line has the given length."""
        return np.maximum(lengths, self.per_chars) * self.edits // self.per_chars

    @property
    def grows_at(self) -> int:
        """The minimum length at which the budget exceeds ``edits``."""
        return (
            -(-(self.edits + 1) * self.per_chars // self.edits)
            if self.edits
            else LINE_LENGTH_BOUND
        )

    def shortest_segment(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return a lower bound on the segment length of anchored lines of at least the given length."""
        length_cap = -(-EDITS_PER_SPARE_SEGMENT * self.per_chars // max(self.edits, 1))
        lengths = np.maximum(np.minimum(lengths, length_cap), self.grows_at)
        return np.maximum(
            lengths * self.per_chars // (lengths * self.edits + self.per_chars), 1
        )

    def segments(self, lengths: np.ndarray) -> np.ndarray:
        """Return each line's segment count: zero below ``grows_at``, otherwise more than its edit budget."""
        n_segments = np.maximum(
            self.of(lengths) + 1, lengths // self.shortest_segment(LINE_LENGTH_BOUND)
        )
        return np.where(lengths >= self.grows_at, n_segments, 0)

    @property
    def shortest_partner(self) -> int:
        """The minimum length of a line that can match one of at least ``grows_at`` code points."""
        return int(self.grows_at - self.of(self.grows_at))


def encode_symbols(lines: pa.Array) -> arrays.RaggedArray:
    """Encode each code point of non-null lines as its last UTF-8 byte. Collisions can only reduce edit distance."""
    encoded, _ = arrays.from_binary(lines, np.int8)
    offsets = arrays.lengths_to_offsets(arrays.numbers(pc.utf8_length(lines)))
    if offsets[-1] < len(encoded):
        encoded = encoded[np.append(encoded[1:] >= -64, True)]
    return encoded.view(np.uint8), offsets


def compute_anchor_keys(
    lines: pa.Array, budget: EditBudget
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each key of ``lines``, its line index, its hash, and whether it is indexed or probe-only.

    Two lines within the budget share a key indexed by the longer one, provided it has at least ``budget.grows_at``
    code points. Null lines and lines too short to be in such a pair have no keys.
    """
    lengths = arrays.numbers(pc.utf8_length(lines).fill_null(0)).astype(np.int64)
    eligible_idx = np.flatnonzero(lengths >= budget.shortest_partner)
    if not len(eligible_idx):
        return eligible_idx, np.zeros(0, np.uint64), np.zeros(0, bool)
    lengths = lengths[eligible_idx]
    anchor_size = min(ANCHOR_CHARS, int(budget.shortest_segment(0)))
    symbols, offsets = encode_symbols(lines.take(eligible_idx))
    ngrams = _pack_ngrams(symbols, min(anchor_size, WORD_CHARS))

    # Rank ties go to the leftmost substring. Substrings that overrun their line get rank 0 and are excluded.
    ranks = _rank_substrings(
        ngrams,
        len(symbols),
        anchor_size,
        int(budget.shortest_segment(LINE_LENGTH_BOUND)) - anchor_size + 1,
    )
    ranks[offsets[1:, None] - np.arange(1, anchor_size)] = 0
    windows = np.minimum(
        budget.shortest_segment(lengths) - anchor_size + 1, MAX_WINDOW
    ).astype(np.uint8)
    anchor_lines, anchors = _select_anchors(ranks, offsets, windows, budget)
    is_probe = _is_window_minimum(ranks, windows, lengths)
    probes = np.flatnonzero(is_probe)
    is_probe[anchors] = False

    def hash_substrings(starts: np.ndarray) -> np.ndarray:
        hashes = ngrams.take(starts) * arrays.GOLDEN
        hashes ^= hashes >> 32
        hashes += ngrams[max(anchor_size - WORD_CHARS, 0) :].take(starts)
        return hashes

    # Positions are twice the offset from the line's midpoint, so one edit changes them by at most one.
    cell_widths = CELL_BUDGETS * budget.of(LENGTH_CLASSES)
    midpoints = offsets[:-1] + offsets[1:]
    line_classes = np.searchsorted(LENGTH_CLASSES, lengths)
    edit_limits = budget.of(lengths)
    n_probes = np.diff(np.searchsorted(probes, offsets))
    probe_lines, probe_midpoints, probe_classes = (
        np.repeat(values, n_probes)
        for values in (eligible_idx, midpoints, line_classes)
    )
    probe_keys = _hash_keys(
        hash_substrings(probes),
        probe_classes,
        _cell_indices(2 * probes - probe_midpoints, cell_widths.take(probe_classes)),
    )

    # Each anchor is already a probe of its line, so only emit the other length classes and cells it can reach.
    anchor_positions = 2 * anchors - midpoints[anchor_lines]
    max_shifts = edit_limits[anchor_lines]
    anchor_hashes = hash_substrings(anchors)
    n_lower_classes = line_classes - np.searchsorted(
        LENGTH_CLASSES, lengths - edit_limits
    )
    key_lines, keys = [probe_lines], [probe_keys]
    for class_offset in range(n_lower_classes.max() + 1):
        anchor_idx = np.flatnonzero(n_lower_classes[anchor_lines] >= class_offset)
        length_classes = line_classes[anchor_lines[anchor_idx]] - class_offset
        positions = anchor_positions[anchor_idx]
        widths = cell_widths[length_classes]
        first_cells = _cell_indices(positions - max_shifts[anchor_idx], widths)
        last_cells = _cell_indices(positions + max_shifts[anchor_idx], widths)
        if class_offset:
            emit_idx, cells = _expand_ranges(first_cells, last_cells)
        else:
            emit_idx = np.flatnonzero(first_cells < last_cells)
            cells = (first_cells + last_cells - _cell_indices(positions, widths))[
                emit_idx
            ]
        key_lines.append(eligible_idx[anchor_lines[anchor_idx[emit_idx]]])
        keys.append(
            _hash_keys(
                anchor_hashes[anchor_idx[emit_idx]], length_classes[emit_idx], cells
            )
        )
    key_lines = np.concatenate(key_lines)
    return (
        key_lines,
        np.concatenate(keys),
        np.append(~is_probe[probes], np.ones(len(key_lines) - len(probes), bool)),
    )


def _pack_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Pack the ``size`` symbols starting at each position into one integer, including padded positions past the end."""
    padded = np.append(symbols, np.zeros(ANCHOR_CHARS + WORD_CHARS, np.uint8))
    ngrams = np.ndarray(len(symbols) + ANCHOR_CHARS, "<u8", padded, strides=1).copy()
    return ngrams if size == WORD_CHARS else ngrams & (1 << 8 * size) - 1


def _rank_substrings(
    ngrams: np.ndarray, n_symbols: int, anchor_size: int, window: int
) -> np.ndarray:
    """Rank each substring by the minimum hash of its short n-grams that start at multiples of ``window``.

    One such n-gram keeps a substring minimal across consecutive windows, which yields fewer probes than hashing the
    whole substring (the mod-minimizer of Groot Koerkamp and Pibiri, WABI 2024).
    """
    hashes = ngrams.astype(np.uint32) * np.uint32(arrays.GOLDEN >> 32)
    return (
        reduce(
            np.minimum,
            (
                hashes[start : start + n_symbols]
                for start in range(0, max(anchor_size - RANK_CHARS, 0) + 1, window)
            ),
        )
        | 1
    )


def _select_anchors(
    ranks: np.ndarray, offsets: np.ndarray, windows: np.ndarray, budget: EditBudget
) -> tuple[np.ndarray, ...]:
    """Return each segment's line index and the start of the minimum-rank substring in its first window."""
    lengths = np.diff(offsets)
    n_segments = budget.segments(lengths)
    line_idx = arrays.parent_indices(arrays.lengths_to_offsets(n_segments))
    starts = (
        offsets[line_idx]
        + lengths[line_idx] * arrays.spans(0, n_segments) // n_segments[line_idx]
    )
    window = windows[line_idx]
    min_rank = ranks[starts]
    shift = np.zeros(len(starts), np.uint8)
    for step in range(1, int(windows.max())):
        rank = ranks[step:].take(starts, mode="clip")
        shift = np.maximum(
            shift, ((rank < min_rank) & (step < window)) * np.uint8(step)
        )
        min_rank = np.minimum(min_rank, rank)
    return line_idx, starts + shift


def _is_window_minimum(
    ranks: np.ndarray, windows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag ranks that are a sliding-window minimum at their line's window size. A narrower window flags a superset."""
    is_min_ahead = ranks > 0
    is_min_behind = ranks > 0
    run_lengths = (ranks > 0).view(np.uint8)
    for step in range(1, int(windows.max())):
        is_nondecreasing = ranks[:-step] <= ranks[step:]
        is_min_ahead[:-step] &= is_nondecreasing
        is_min_behind[step:] &= ~is_nondecreasing
        is_min_ahead[-step:] = is_min_behind[:step] = False
        run_lengths += is_min_ahead.view(np.uint8)
        run_lengths += is_min_behind.view(np.uint8)
    return run_lengths >= np.repeat(windows, lengths)


def _cell_indices(positions: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Compute ``positions // widths`` with float division, which is exact at this magnitude and several times faster."""
    return np.floor(positions / widths).astype(np.int64)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive integer ranges, returning the range index and value of each element."""
    counts = ends - starts + 1
    return arrays.parent_indices(arrays.lengths_to_offsets(counts)), arrays.spans(
        starts, counts
    )


def _hash_keys(
    hashes: np.ndarray, length_classes: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    return arrays.mix64(
        hashes
        + (cells * len(LENGTH_CLASSES) + length_classes).view(np.uint64)
        * arrays.MULTIPLIERS[0]
    )
