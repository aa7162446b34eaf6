"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.texts import Texts

_COMPARE_BATCH_BYTES = 1 << 22


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes of a non-negative integer sequence, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    radix = max(int(text.max()), size) + 2
    pairs = text[:-1] * radix + text[1:]
    if radix**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # If the last mod-1 triple is complete, append an empty sentinel so comparisons cannot run into the mod-2 triples.
    mod1_positions = np.arange(1, size + (size % 3 == 1), 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    order = _sample_order(pairs[sample] * radix + text[sample + 2])[
        int(size % 3 == 1) :
    ]
    sample = sample[order]
    is_mod1 = order < len(mod1_positions)
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Mod-0 and mod-1 suffixes both reach a ranked sample position after one symbol; mod-0 and mod-2 after two.
    shift1_keys = text[:size] * radix + ranks[1:-2]
    shift2_keys = pairs[:size] * radix + ranks[2:-1]
    mod0_positions = 3 * np.argsort(shift1_keys[::3])
    insertion_points = np.searchsorted(
        shift1_keys[sample[is_mod1]], shift1_keys[mod0_positions]
    )
    insertion_points += np.searchsorted(
        shift2_keys[sample[~is_mod1]], shift2_keys[mod0_positions]
    )
    return np.insert(sample, insertion_points, mod0_positions)


def _sample_order(triples: np.ndarray) -> np.ndarray:
    """Return the sort order of the sampled triples, recursing on the sequence of their ranks if there are duplicates."""
    order = np.argsort(triples)
    is_new = np.diff(triples[order], prepend=-1) != 0
    if is_new.all():
        return order
    ranks = np.empty(len(triples), np.int64)
    ranks[order] = np.cumsum(is_new)
    return suffix_array(ranks)


def compare_windows(
    texts: Texts, has_duplicates: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over `length`-byte window starts: all repeated windows, and one occurrence of each distinct one.

    Equal windows are adjacent in suffix order. A text flagged in `has_duplicates` represents several identical
    texts, so all of its windows count as repeated.
    """
    window_counts = np.maximum(texts.lengths - length + 1, 0)
    starts = concat_ranges(texts.offsets[:-1], window_counts)
    is_window, is_repeated = np.zeros((2, len(texts.data)), bool)
    is_window[starts], is_repeated[starts] = True, np.repeat(
        has_duplicates, window_counts
    )
    suffixes = suffix_array(texts.data)
    suffixes = suffixes[is_window[suffixes]]
    batch_size = _COMPARE_BATCH_BYTES // length + 1
    is_distinct = is_window.copy()
    for batch_start in range(0, len(suffixes), batch_size):
        batch = suffixes[batch_start : batch_start + batch_size + 1]
        prefixes = sliding_window_view(texts.data, length)[batch]
        matches = np.flatnonzero((prefixes[1:] == prefixes[:-1]).all(axis=1))
        is_repeated[batch[matches]] = is_repeated[batch[matches + 1]] = True
        is_distinct[batch[matches + 1]] = False
    return is_repeated, is_distinct
