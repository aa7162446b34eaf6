"""Byte-level BPE encoding and decoding. The vocabulary (a few megabytes) is broadcast, so neither needs a shuffle.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, the layout that training
code memory-maps. Read it with `numpy.frombuffer(token_ids, "<u4")`.
"""

from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillhouse.llm.merging import merge_pieces
from tillhouse.llm.tasks import Columns, annotate, utf8
from tillhouse.llm.texts import SPACE, Texts
from tillhouse.llm.vocabulary import Vocabulary

TOKEN_TYPE = np.dtype("<u4")

# Standard byte-level BPE pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

_ENCODE_BLOCK_BYTES = 5 << 20
_MEMO_BYTES = 24 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text. Each match of the split pattern is merged independently.

    Null or empty texts have no tokens. When pairs tie on rank, the leftmost merges first. Rows are encoded
    independently, so null ids and duplicate rows need no special handling. A piece of any length takes O(n log n).
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_block(texts: pa.Array) -> Columns:
        encoded = _get_cached_encoder(broadcast_vocabulary.value).encode(
            Texts.of(texts)
        )
        return {
            "token_ids": encoded.arrow(),
            "n_tokens": encoded.lengths // TOKEN_TYPE.itemsize,
        }

    return annotate(
        docs,
        [utf8()],
        encode_block,
        "token_ids binary, n_tokens long",
        _ENCODE_BLOCK_BYTES,
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null decodes to empty bytes; out-of-vocabulary ids raise an error.

    The result is binary because a token sequence may start or end in the middle of a character.
    """
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_block(token_ids: pa.Array) -> Columns:
        packed = Texts.of(token_ids)
        token_bytes = broadcast_tokens.value.arrow().take(packed.data.view(TOKEN_TYPE))
        return {
            "decoded": _concat_parts(
                token_bytes, packed.offsets // TOKEN_TYPE.itemsize
            ).arrow()
        }

    return annotate(
        rows, [coalesce("token_ids", lit(b""))], decode_block, "decoded binary"
    )


class Encoder:
    """Encodes blocks of texts, caching the token ids of recently seen words to avoid repeating their merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._memo = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: Texts) -> Texts:
        """Return the packed token ids of each text."""
        boundaries = _word_boundaries(texts)
        words = Texts(texts.data, boundaries).arrow(pa.string()).dictionary_encode()
        ids = self._recall(words.dictionary)
        return _concat_parts(
            ids.take(words.indices), np.searchsorted(boundaries, texts.offsets)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._memo["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._memo) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._memo["ids"], self._merge(words.take(misses))]
        ).take(cache_indices)
        cache = pa.concat_batches(
            [
                pa.record_batch({"word": words, "ids": ids}),
                self._memo.filter(matches < 0),
            ]
        )
        self._memo = cache[: len(cache) * _MEMO_BYTES // max(cache.nbytes, _MEMO_BYTES)]
        return ids

    def _merge(self, words: pa.Array) -> pa.Array:
        pieces, offsets = _pretokenise(words)
        merged = _pack_token_ids(*merge_pieces(pieces, self._vocabulary))
        if self._vocabulary.takes_whole_pieces:
            piece_ids = pc.index_in(pieces.arrow(), self._vocabulary.tokens.arrow())
            packed_piece_ids = _pack_token_ids(
                piece_ids.fill_null(0).to_numpy(), np.arange(len(piece_ids) + 1)
            )
            merged = pc.if_else(piece_ids.is_valid(), packed_piece_ids, merged)
        return _concat_parts(merged, offsets).arrow()


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return an encoder that is reused across tasks. Each worker caches only one, however many jobs it runs."""
    return Encoder(vocabulary)


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Find split offsets that leave the split pattern's matches unchanged.

    Splits fall before a space that is not followed by whitespace, and between a letter and `.` or `,`.
    """
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[spaces] = ~_MAY_BEGIN_SPACE[data[spaces + 1]]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _pretokenise(words: pa.Array) -> tuple[Texts, np.ndarray]:
    """Return the split pattern's matches and per-word offsets. Most words are a single match and skip the regex."""
    flat = Texts.of(words)
    is_simple_word = pc.and_(
        pc.starts_with(words, " "), pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, 1))
    )
    to_split = np.flatnonzero(~is_simple_word.to_numpy(zero_copy_only=False))
    is_boundary = np.zeros(len(flat.data) + 1, bool)
    is_boundary[flat.offsets] = True
    for end, word in zip(
        flat.offsets[to_split].tolist(),
        words.take(to_split).to_numpy(zero_copy_only=False),
    ):
        for piece in SPLIT_PATTERN.findall(word):
            end += len(piece.encode())
            is_boundary[end] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(flat.data, boundaries), np.searchsorted(boundaries, flat.offsets)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(
        ids.astype(TOKEN_TYPE).view(np.uint8), offsets * TOKEN_TYPE.itemsize
    ).arrow()


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> Texts:
    flat = Texts.of(parts)
    return Texts(flat.data, flat.offsets[offsets])
