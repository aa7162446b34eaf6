"""Byte-level BPE vocabularies, loaded from public tokenizer files."""

import base64
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.texts import Texts

# Sentinels for the rank of an unmergeable pair and the token id of an empty slot.
NO_RANK = NO_TOKEN = (1 << 22) - 1

# Bytes that map to themselves in a tokenizer's JSON file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE lookup tables: token id to bytes, mergeable id pair to rank, and rank to merged token id.

    If `takes_whole_pieces` is set, a piece found in the vocabulary is encoded as that token, regardless of merges.
    """

    tokens: Texts
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    takes_whole_pieces: bool

    @classmethod
    def read(cls, filename: str, folder: str | None = None) -> Self:
        """Read a `.tiktoken` rank file or a tokenizer's `.json` file from `folder`, which defaults to TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix == ".json":
            return cls.of_tokenizer(json.loads(path.read_bytes()))
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def of_ranks(cls, ids: Mapping[bytes, int]) -> Self:
        """Build a vocabulary from token ranks. A pair merges if it concatenates to a token, whose id is the rank."""
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        ranks = {
            pair_key(ids[left], ids[right]): rank
            for left, right, rank in splits
            if left in ids and right in ids
        }
        return cls._of(ids, ranks, np.arange(max(ids.values()) + 1), True)

    @classmethod
    def of_tokenizer(cls, config: Mapping) -> Self:
        """Build a vocabulary from a tokenizer's JSON config.

        Only the listed pairs merge, ranked in list order. Special tokens in the input are treated as ordinary text.
        """
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        unsupported = [
            config["normalizer"],
            splitter.get("add_prefix_space"),
            not splitter.get("use_regex", True),
        ]
        unsupported += [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        if (
            model["type"] != "BPE"
            or splitter.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls._of(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in vocab.items()
            },
            {
                pair_key(vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            np.array([vocab[left + right] for left, right in merges], np.int64),
            model.get("ignore_merges", False),
        )

    @classmethod
    def _of(
        cls,
        ids: Mapping[bytes, int],
        ranks: Mapping[int, int],
        merged_ids: np.ndarray,
        match_whole: bool,
    ) -> Self:
        if max(*ids.values(), len(merged_ids)) >= NO_TOKEN or any(
            bytes([byte]) not in ids for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs a token for each byte, and ids below {NO_TOKEN}"
            )
        id_to_token = {token_id: token for token, token_id in ids.items()}
        tokens = Texts.of(
            pa.array(
                [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
                pa.binary(),
            )
        )
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        pairs = pd.Index(list(ranks), dtype=np.int64)
        return cls(
            tokens,
            byte_ids,
            pairs,
            np.array([*ranks.values(), NO_RANK]),
            merged_ids,
            match_whole,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or NO_RANK if the pair does not merge."""
        return self.pair_ranks[
            self.pairs.get_indexer(pair_key(left, right).ravel())
        ].reshape(left.shape)

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """Merge ranks keyed by `pair_key`, for single-pair lookups."""
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))


def pair_key(left, right):
    """Pack two token ids into one integer key. Works element-wise on arrays."""
    return left << 32 | right
