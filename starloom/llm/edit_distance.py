"""Bounded Levenshtein distance, computed only within the diagonal band allowed by the edit limit.

Batches of pairs use a vectorized form of Ukkonen's furthest-reaching diagonal algorithm. A single pair, or one with a
wide band, uses Hyyrö's banded variant of Myers' bit-parallel algorithm.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm import arrays

HISTOGRAM_BINS = 32
BIGRAM_BINS = 256
BIGRAM_FACTOR = 29
MAX_CELLS_PER_BATCH = 1 << 17
MAX_VECTORIZED_EDITS = 192
MIN_VECTORIZED_PAIRS = 4
FIRST_STRIDE, STRIDE = 8, 64
SENTINEL_CODE_POINT = 0x110000


def build_histograms(
    symbols: np.ndarray, offsets: np.ndarray, bins: int = HISTOGRAM_BINS
) -> np.ndarray:
    """Return one histogram per list, binning symbols by their low bits. Counts wrap modulo 256."""
    lengths = np.diff(offsets)
    histograms = np.empty((len(offsets) - 1, bins), np.uint8)
    for batch in arrays.split_by_weight(lengths + bins, MAX_CELLS_PER_BATCH):
        bin_indices = np.repeat(
            np.arange(0, histograms[batch].size, bins), lengths[batch]
        )
        bin_indices += symbols[offsets[batch.start] : offsets[batch.stop]] & bins - 1
        histograms[batch] = np.bincount(
            bin_indices, minlength=histograms[batch].size
        ).reshape(-1, bins)
    return histograms


def histogram_distances(
    histograms: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the L1 distance for each pair of histograms. Wrapping modulo 256 can only underestimate it."""
    distances = np.empty(len(left_idx), np.int64)
    batch_size = MAX_CELLS_PER_BATCH // histograms.shape[1]
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        differences = histograms.take(left_idx[batch], axis=0) - histograms.take(
            right_idx[batch], axis=0
        )
        distances[batch] = (
            np.abs(differences.view(np.int8))
            .view(np.uint8)
            .sum(axis=1, dtype=np.uint16)
        )
    return distances


class TextBatch:
    """A batch of non-null texts, preprocessed for pairwise edit distance checks."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.to_pylist()
        self.lengths = arrays.numbers(pc.utf8_length(texts)).astype(np.int64)
        self.offsets = arrays.lengths_to_offsets(self.lengths + 1)
        code_points = np.frombuffer(
            "\0".join([*self.texts, "\0" * STRIDE]).encode("utf-32-le"), np.uint32
        )
        low_bytes = code_points.astype(np.uint8)
        bigrams = low_bytes[:-1] * BIGRAM_FACTOR + low_bytes[1:]
        bigrams[self.offsets[1:] - 1] = 0
        self.characters, self.bigrams = build_histograms(
            low_bytes, self.offsets
        ), build_histograms(bigrams, self.offsets, BIGRAM_BINS)
        # Terminate each side with a different sentinel so that a match cannot run past the end of a text.
        self.left = code_points.copy()
        self.right = code_points.copy()
        self.left[self.offsets[1:] - 1], self.right[self.offsets[1:] - 1] = (
            SENTINEL_CODE_POINT,
            SENTINEL_CODE_POINT + 1,
        )

    def may_be_within(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass the length and histogram prefilters.

        One edit changes at most two character counts and four bigram counts.
        """
        length_diff = np.abs(self.lengths[left_idx] - self.lengths[right_idx])
        pairs = np.flatnonzero(length_diff <= limits)
        for histograms, per_edit in ((self.characters, 2), (self.bigrams, 4)):
            pairs = pairs[
                histogram_distances(histograms, left_idx[pairs], right_idx[pairs])
                + length_diff[pairs]
                <= per_edit * limits[pairs]
            ]
        return pairs

    def within(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Evaluate ``is_within_edit_distance`` for each pair of texts, given by index."""
        is_match = np.abs(self.lengths[left_idx] - self.lengths[right_idx]) <= limits
        can_vectorize = (limits <= MAX_VECTORIZED_EDITS) & (
            len(limits) >= MIN_VECTORIZED_PAIRS
        )
        vectorized_pairs = np.flatnonzero(is_match & can_vectorize)
        for pair in np.flatnonzero(is_match & ~can_vectorize):
            is_match[pair] = is_within_edit_distance(
                self.texts[left_idx[pair]],
                self.texts[right_idx[pair]],
                int(limits[pair]),
            )
        for pairs in (
            vectorized_pairs[batch]
            for batch in arrays.split_by_weight(
                limits[vectorized_pairs] + 1, MAX_CELLS_PER_BATCH
            )
        ):
            is_match[pairs] = self._side_by_side(
                left_idx[pairs], right_idx[pairs], limits[pairs]
            )
        return is_match

    def _side_by_side(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Run Ukkonen's algorithm on all pairs at once.

        Each iteration allows one more edit and records the furthest row on every diagonal that can still reach the end.
        """
        left_lengths = self.lengths[left_idx]
        length_diff = self.lengths[right_idx] - self.lengths[left_idx]
        band_offsets = arrays.lengths_to_offsets(2 * limits + 3)
        main_diagonal = band_offsets[:-1] + limits + 1
        furthest = np.full(band_offsets[-1], -1)
        is_match = np.zeros(len(limits), bool)
        pairs = np.arange(len(limits))
        edits = 0
        while len(pairs):
            remaining_edits = limits[pairs] - edits
            min_diagonal = np.maximum(
                length_diff[pairs] - remaining_edits,
                -np.minimum(edits, left_lengths[pairs]),
            )
            widths = (
                np.minimum(
                    length_diff[pairs]
                    + np.minimum(remaining_edits, left_lengths[pairs]),
                    edits,
                )
                - min_diagonal
                + 1
            )
            pair = np.repeat(pairs, widths)
            diagonal = arrays.spans(min_diagonal, widths)
            cell = main_diagonal[pair] + diagonal
            row = np.maximum(
                np.maximum(furthest[cell], furthest[cell + 1]) + 1, furthest[cell - 1]
            )
            row = np.minimum(
                row, left_lengths[pair] + np.minimum(length_diff[pair] - diagonal, 0)
            )
            left_pos = self.offsets[left_idx][pair] + row
            right_pos = self.offsets[right_idx][pair] + row + diagonal
            furthest[cell] = row + self._matching(left_pos, right_pos)
            is_match[pairs] = (
                furthest[main_diagonal[pairs] + length_diff[pairs]]
                == left_lengths[pairs]
            )
            pairs = pairs[~is_match[pairs] & (remaining_edits > 0)]
            edits = edits + 1
        return is_match

    def _matching(self, left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        """Return the common prefix length, in code points, starting at each pair of positions."""
        is_equal = self.left[left_pos] == self.right[right_pos]
        match_lengths = is_equal.astype(np.int64)
        active = np.flatnonzero(is_equal)
        stride = FIRST_STRIDE
        left_windows = sliding_window_view(self.left, STRIDE)
        right_windows = sliding_window_view(self.right, STRIDE)
        while len(active):
            mismatches = (
                left_windows[left_pos[active] + match_lengths[active], :stride]
                != right_windows[right_pos[active] + match_lengths[active], :stride]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            match_lengths[active] += first_mismatch + stride * all_equal
            active, stride = active[all_equal], STRIDE
        return match_lengths


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``limit``.

    Only diagonals within ``limit`` of the main diagonal are tracked, one bit each, so runtime is linear in the length.
    """
    text, pattern = sorted((left, right), key=len)
    length_diff = len(pattern) - len(text)
    if length_diff > limit:
        return False
    for _ in ("start", "end"):
        prefix_length = len(commonprefix((text, pattern)))
        text = text[prefix_length:][::-1]
        pattern = pattern[prefix_length:][::-1]

    high_bit = 1 << 2 * limit
    band_mask = 2 * high_bit - 1
    vertical_pos = band_mask >> limit << limit
    vertical_neg = (1 << limit) - 1
    final_diagonal = 1 << (limit + length_diff)
    distance = length_diff
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(text)):
        if column + limit < len(pattern):
            bits, last_column = char_masks.get(pattern[column + limit], (0, column))
            char_masks[pattern[column + limit]] = (
                bits >> (column - last_column) | high_bit,
                column,
            )
        if column < 0:
            continue
        bits, last_column = char_masks.get(text[column], (0, column))
        match_mask = bits >> (column - last_column)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & final_diagonal
        if distance > limit:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True
