"""Deletion neighbourhoods of strings as hashed keys (Mor and Fraenkel, 1982; Bocek, Hunt and Stiller, 2007).

A variant is the result of deleting at most one character at each of k edit sites, together with the positions
of those sites in the result. Two strings are within edit distance k if and only if they share a variant.

Each string has many variants, but most strings have no near match. A site can therefore cover a range of
positions, whose characters are excluded from the key. Strings that share a variant also share all of its
coarser keys, so only the ranges of shared keys need to be refined.
"""

from dataclasses import dataclass, replace
from itertools import product
from os.path import commonprefix
from typing import Self

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.hashing import RollingHash, combine
from tillhouse.llm.texts import Texts


@dataclass(frozen=True)
class Variants:
    """One row per variant: its source string's index and start offset, its length, and three columns per edit site.

    A site spans `low` to `high` inclusive, and `deleted` is the cumulative deletion count including that site.
    """

    hashes: RollingHash
    string: np.ndarray
    start: np.ndarray
    size: np.ndarray
    deleted: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, strings: Texts, max_edits: int, min_chars: int = 0) -> Self:
        """Build the coarsest variants of strings with at least `min_chars` code points. Sites span all positions."""
        code_points = np.frombuffer(
            strings.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = strings.lengths - strings.count(strings.data & 0xC0 == 0x80)
        deletion_masks = np.array(list(product([0, 1], repeat=max_edits)), np.int64)
        sizes = lengths[:, None] - deletion_masks.sum(axis=1)
        string_index, mask_index = np.nonzero(
            (sizes >= 0) & (lengths[:, None] >= min_chars)
        )
        size = sizes[string_index, mask_index]
        deleted = deletion_masks.cumsum(axis=1)[mask_index]
        start = lengths_to_offsets(lengths)[string_index]
        low = np.zeros_like(deleted)
        return cls(
            RollingHash(code_points),
            string_index,
            start,
            size,
            deleted,
            low,
            low + size[:, None],
        )

    def take(self, rows: np.ndarray | slice) -> Self:
        return replace(
            self,
            **{
                name: column[rows]
                for name, column in vars(self).items()
                if name != "hashes"
            }
        )

    def opened(self, num_parts: int | None = None) -> Self:
        """Split each site's range into at most `num_parts` subranges, or into single positions by default."""
        variants = self
        for site in range(self.low.shape[1]):
            widths = variants.high[:, site] - variants.low[:, site] + 1
            counts = widths if num_parts is None else np.minimum(widths, num_parts)
            parents = np.repeat(np.arange(len(counts)), counts)
            part_index = concat_ranges(0, counts)
            variants = variants.take(parents)
            widths = widths[parents]
            counts = counts[parents]
            variants.high[:, site] = (
                variants.low[:, site] + (part_index + 1) * widths // counts - 1
            )
            variants.low[:, site] += part_index * widths // counts
            if site:
                variants = variants.take(
                    variants.low[:, site] >= variants.low[:, site - 1]
                )
        return variants

    def keys(self) -> np.ndarray:
        """Hash each variant's length, its site positions and the characters between the sites."""
        fields = [self.size]
        position = 0
        base = self.start
        for low, high, deleted in zip(self.low.T, self.high.T, self.deleted.T):
            fields += [
                low,
                self.hashes.between(base + position, base + np.maximum(position, low)),
            ]
            position, base = high, self.start + deleted
        return combine(
            *fields, self.hashes.between(base + position, base + self.size)
        ).view(np.int64)


def is_within_edits(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_steps = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edits(left[prefix_len + i :], right[prefix_len + j :], max_edits - 1)
        for i, j in edit_steps
    )
