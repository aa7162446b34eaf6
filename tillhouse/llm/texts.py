"""Array-backed representations of texts, words and lines that avoid creating a Python object per item."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.hashing import hash_strings

NEWLINE, SPACE = b"\n "


@dataclass(frozen=True)
class Texts:
    """Byte strings stored contiguously in `data` and delimited by `offsets`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the texts to an Arrow binary or string array."""
        offsets = pa.array(self.offsets).cast(pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            data_type, len(self), [None, offsets, pa.py_buffer(self.data)]
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Copy the given byte ranges, which may overlap, into a new instance."""
        return type(self)(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of each text: `ids` index the block's `distinct` words, `starts` are byte offsets."""

    distinct: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        in_word = texts.in_word()
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(in_word[boundaries[:-1]])
        encoded = (
            Texts(texts.data, boundaries)
            .arrow(pa.string())
            .take(word_runs)
            .dictionary_encode()
        )
        starts = boundaries[word_runs]
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, ids, starts, np.searchsorted(starts, texts.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across blocks."""
        return hash_strings(Texts.of(self.distinct))[self.ids]


@dataclass(frozen=True)
class Lines:
    """Byte ranges of the lines in each text. A text with n newlines has n + 1 lines."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        newlines = np.flatnonzero(texts.data == NEWLINE)
        starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([texts.offsets[1:], newlines]))
        return cls(
            texts,
            starts,
            ends,
            np.searchsorted(newlines, texts.offsets) + np.arange(len(texts) + 1),
        )

    def contents(self) -> Texts:
        """Return each line as a separate text, without its newline."""
        return Texts(
            self.texts.data[self.texts.data != NEWLINE],
            lengths_to_offsets(self.ends - self.starts),
        )

    def joined(self, keep_mask: np.ndarray) -> Texts:
        """Rebuild each text by joining the lines selected by `keep_mask` with newlines."""
        kept_before = lengths_to_offsets(keep_mask)
        has_newline = keep_mask & (
            kept_before[1:]
            < np.repeat(kept_before[self.offsets[1:]], np.diff(self.offsets))
        )
        n_kept = (self.ends - self.starts) * keep_mask + has_newline
        n_skipped = np.diff(self.starts, append=len(self.texts.data)) - n_kept
        byte_mask = np.repeat(
            np.tile([True, False], len(n_kept)),
            np.column_stack([n_kept, n_skipped]).ravel(),
        )
        return Texts(
            self.texts.data[byte_mask], lengths_to_offsets(n_kept)[self.offsets]
        )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct row of the given non-negative integer columns."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = pd.factorize(codes)[0]
        codes = codes * radix + column
    return pd.factorize(codes)[0]
