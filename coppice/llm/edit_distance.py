"""Check whether two strings are within a given Levenshtein distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from coppice.llm.arrays import sizes_to_offsets, batch_slices

_ANCHOR_LENGTH = 12
_NGRAM_SIZE = 3
# An alignment that leaves a band of N diagonals costs at least N edits. Each width is a whole number of 64-bit words.
_BAND_WIDTHS = (64, 128, 256, 512)
# With fewer pairs or longer strings than these limits, comparing one pair at a time is faster.
_FEWEST_BANDED_PAIRS, _BANDED_LENGTH = 12, 5120
_CHARACTERS_AT_ONCE, _PLACES_AT_ONCE = 1 << 21, 16
_SENTINEL_CODE_POINT = 0x110000


def within_edit_distances(
    pairs: Sequence[tuple[str, str]], limits: Sequence[int]
) -> list[bool]:
    """:func:`within_edit_distance` for many pairs, of which those with like limits are computed side by side."""
    pairs = [(a, b) if len(a) <= len(b) else (b, a) for a, b in pairs]
    short_lengths, long_lengths = (
        np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1)
    )
    max_distances = np.array(limits, np.int64)
    is_within = np.zeros(len(pairs), bool)
    is_pending = long_lengths - short_lengths <= max_distances
    for band_width in _BAND_WIDTHS:
        eligible = np.flatnonzero(
            is_pending & (max_distances < band_width) & (long_lengths <= _BANDED_LENGTH)
        )
        if len(eligible) >= _FEWEST_BANDED_PAIRS:
            for batch_slice in batch_slices(
                long_lengths[eligible], _CHARACTERS_AT_ONCE
            ):
                indices = eligible[batch_slice]
                is_within[indices] = _within_band(
                    [pairs[i] for i in indices.tolist()],
                    max_distances[indices],
                    band_width,
                )
            is_pending[eligible] = False
    for i in np.flatnonzero(is_pending).tolist():
        is_within[i] = within_edit_distance(*pairs[i], limits[i])
    return is_within.tolist()


def within_edit_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``.

    The result is exact. Cheap upper and lower bounds resolve nearly all pairs before the quadratic computation.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    a, b = _strip_common_affixes(a, b)
    if max(len(a), len(b)) <= limit or _anchored_upper_bound(a, b) <= limit:
        return True
    if _ngram_lower_bound(a, b) > limit:
        return False
    # Removing equal-length suffixes never increases the distance, so prefixes can reject unrelated strings early.
    min_length = min(len(a), len(b))
    prefix_length = limit + limit // 2 + _ANCHOR_LENGTH
    while 2 * prefix_length < min_length:
        if (
            edit_distance(
                a[: prefix_length - min_length], b[: prefix_length - min_length]
            )
            > limit
        ):
            return False
        prefix_length *= 2
    return edit_distance(a, b) <= limit


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Python integers serve as the bit vectors for a whole DP column: ``vp``/``vn`` and ``hp``/``hn`` mark the positive
    and negative vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    if not a:
        return len(b)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(a)) - 1
    vp, vn = full_mask, 0
    for char in b:
        matches = char_masks.get(char, 0)
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (d0 & vp) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(b) + vp.bit_count() - vn.bit_count()


def _within_band(
    pairs: Sequence[tuple[str, str]], limits: np.ndarray, band_width: int
) -> np.ndarray:
    """Return whether each pair has an alignment within ``band_width`` diagonals that meets its limit (Hyyrö, 2003).

    Each pair must have its shorter string first. The cost along the final diagonal increases by 0 or 1 per character,
    so a pair exits early once it exceeds its limit or can no longer exceed it. Bit vectors are named as in
    :func:`edit_distance`.
    """
    short_lengths, long_lengths = np.array([(len(a), len(b)) for a, b in pairs]).T
    short_text, long_text = (
        " " * band_width + "".join(strings) + " " * (band_width + _PLACES_AT_ONCE)
        for strings in zip(*pairs)
    )
    columns = sliding_window_view(_to_code_points(short_text), _PLACES_AT_ONCE)
    rows = sliding_window_view(
        _to_code_points(long_text), band_width + _PLACES_AT_ONCE - 1
    )
    costs = long_lengths - short_lengths
    diagonals = np.arange(band_width)
    margins = (band_width - 1 - costs) // 2
    column_starts = band_width + sizes_to_offsets(short_lengths)[:-1]
    row_starts = band_width + sizes_to_offsets(long_lengths)[:-1] - margins
    vp, final_diagonal = _pack_bit_words(
        diagonals >= margins[:, None]
    ), _pack_bit_words(diagonals == (margins + costs)[:, None])
    active, vn = np.arange(len(pairs)), np.zeros_like(vp)
    for position in range(0, short_lengths.max(), _PLACES_AT_ONCE):
        is_pending = (costs[active] <= limits[active]) & (
            costs[active] + short_lengths[active] - position > limits[active]
        )
        if not is_pending.any():
            break
        active, vp, vn, final_diagonal = (
            array.compress(is_pending, -1) for array in (active, vp, vn, final_diagonal)
        )
        band_chars = rows[row_starts[active] + position]
        if position < band_width // 2:
            band_chars[
                position + np.arange(band_chars.shape[1]) < margins[active, None]
            ] = _SENTINEL_CODE_POINT
        d0_block = _pack_bit_words(
            sliding_window_view(band_chars, band_width, axis=1)
            == columns[column_starts[active] + position][:, :, None]
        )
        for d0 in d0_block:
            d0 |= _add_multiword(d0 & vp, vp) ^ vp | vn
            hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
            if len(d0) > 1:
                d0_shifted[:-1] |= d0[1:] << 63
            vp, vn = (d0 & vp) | ~(d0_shifted | hp), d0_shifted & hp
        in_bounds = (
            position + np.arange(_PLACES_AT_ONCE)[:, None] < short_lengths[active]
        )
        costs[active] += (in_bounds & ~(d0_block & final_diagonal).any(axis=1)).sum(
            axis=0
        )
    return costs <= limits


def _pack_bit_words(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first, and move the first axis to the end."""
    words = (
        np.packbits(bits, bitorder="little").view("<u8").reshape(*bits.shape[:-1], -1)
    )
    return np.ascontiguousarray(np.moveaxis(words, 0, -1))


def _add_multiword(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add multiword integers whose words are stored along the first axis, least significant first."""
    sums = a + b
    if len(sums) > 1:
        carries = sums < a
        for word in range(1, len(sums)):
            sums[word] += carries[word - 1]
            carries[word] |= sums[word] < carries[word - 1]
    return sums


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    prefix_length = _common_prefix_length(a, b)
    suffix_length = _common_prefix_length(
        a[prefix_length:][::-1], b[prefix_length:][::-1]
    )
    return (
        a[prefix_length : len(a) - suffix_length],
        b[prefix_length : len(b) - suffix_length],
    )


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low


def _anchored_upper_bound(a: str, b: str) -> int:
    """Return an upper bound on the edit distance by recursively splitting both strings at a common substring."""
    a, b = _strip_common_affixes(a, b)
    if min(len(a), len(b)) >= 3 * _ANCHOR_LENGTH:
        # A substring may match by chance, so try several anchors and use the one with the median shift.
        if anchors := sorted(
            filter(
                None,
                (
                    _find_nearest_anchor(a, b, len(a) * eighths // 8)
                    for eighths in range(2, 7)
                ),
            )
        ):
            shift, start = anchors[len(anchors) // 2]
            return _anchored_upper_bound(
                a[:start], b[: start + shift]
            ) + _anchored_upper_bound(a[start:], b[start + shift :])
    return max(len(a), len(b))


def _find_nearest_anchor(a: str, b: str, start: int) -> tuple[int, int] | None:
    """Find the nearest match in ``b`` of the substring of ``a`` at ``start``. Return ``(shift, start)`` or None."""
    anchor = a[start : start + _ANCHOR_LENGTH]
    max_shift = abs(len(a) - len(b)) + len(a) // 16 + _ANCHOR_LENGTH
    positions = b.find(anchor, start, start + max_shift + _ANCHOR_LENGTH), b.rfind(
        anchor, max(0, start - max_shift), start + _ANCHOR_LENGTH
    )
    shifts = [position - start for position in positions if position >= 0]
    return (min(shifts, key=abs), start) if shifts else None


def _ngram_lower_bound(a: str, b: str) -> float:
    """Return a lower bound on the edit distance: one edit changes trigram counts by at most 6 in total (Ukkonen, 1992)."""
    code_points = [
        np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        for text in (a, b)
    ]
    trigrams = [
        codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:] for codes in code_points
    ]
    _, inverse = np.unique(np.concatenate(trigrams), return_inverse=True)
    signs = np.repeat([1, -1], [len(grams) for grams in trigrams])
    return float(np.abs(np.bincount(inverse, signs)).sum()) / (2 * _NGRAM_SIZE)
