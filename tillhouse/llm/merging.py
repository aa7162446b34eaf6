"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Tokens form a doubly linked list, each stored at the position of its first byte. Each leaf holds the rank of the
pair starting at that position, with the position packed into its low bits, and each internal node holds the
minimum of its children. The root is therefore the leftmost pair with the lowest rank. Merging it updates three
leaves, so a piece of n bytes takes O(n log n) steps.
"""

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.texts import Texts
from tillhouse.llm.vocabulary import NO_RANK, NO_TOKEN, Vocabulary, pair_key

# Deeper trees are too rare to benefit from vectorisation, so they are processed one at a time.
_FOREST_DEPTH = 8
_FOREST_LEAVES = 1 << 17


def merge_pieces(
    pieces: Texts, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flattened token ids along with each piece's offsets into them."""
    tokens = vocabulary.byte_ids[pieces.data]
    lengths = pieces.lengths
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for depth in range(1, _FOREST_DEPTH + 1):
        piece_indices = np.flatnonzero(depths == depth)
        batch_size = _FOREST_LEAVES >> depth
        for start in range(0, len(piece_indices), batch_size):
            batch = piece_indices[start : start + batch_size]
            positions = concat_ranges(pieces.offsets[batch], lengths[batch])
            tokens[positions] = _merge_vectorised(
                tokens[positions], lengths[batch], depth, vocabulary
            )
    for piece in np.flatnonzero(depths > _FOREST_DEPTH):
        positions = slice(*pieces.offsets[piece : piece + 2])
        tokens[positions] = _merge_single_piece(
            tokens[positions], int(depths[piece]), vocabulary
        )
    has_token = tokens != NO_TOKEN
    return tokens[has_token], lengths_to_offsets(has_token)[pieces.offsets]


def _build_merge_trees(
    tokens: np.ndarray, lengths: np.ndarray, depth: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return flattened padded token rows (each ending in a sentinel), segment trees and a non-padding mask."""
    width = 1 << depth
    token_mask = np.arange(width + 1) < lengths[:, None]
    slots = np.full(token_mask.shape, NO_TOKEN)
    slots[token_mask] = tokens
    trees = np.zeros(
        (len(lengths), 2 * width), np.min_scalar_type(-NO_RANK << depth + 1)
    )
    trees[:, width:] = vocabulary.ranks(
        slots[:, :-1], slots[:, 1:]
    ) << depth | np.arange(width)
    for level in reversed(range(depth)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return slots.ravel(), trees.ravel(), token_mask.ravel()


def _merge_vectorised(
    tokens: np.ndarray, lengths: np.ndarray, depth: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE merges to pieces with the same tree depth. Each pass performs one merge per unfinished piece."""
    width = 1 << depth
    slots, trees, token_mask = _build_merge_trees(tokens, lengths, depth, vocabulary)
    prev_slot = np.arange(len(slots)) - 1
    next_slot = np.arange(len(slots)) + 1

    def update_trees(
        pieces: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        tree_offsets = pieces << depth + 1
        nodes = width + positions
        min_keys = (ranks << depth | positions).astype(trees.dtype)
        for _ in range(depth):
            flat_indices = tree_offsets + nodes
            trees[flat_indices] = min_keys
            np.minimum(min_keys, trees[flat_indices ^ 1], out=min_keys)
            nodes >>= 1
        trees[tree_offsets + 1] = min_keys

    while len(pieces := np.flatnonzero(trees[1 :: 2 * width] >> depth != NO_RANK)):
        min_keys, row_offsets = trees[pieces * 2 * width + 1], pieces * (width + 1)
        left = row_offsets + (min_keys & width - 1)
        right = next_slot[left]
        predecessors = prev_slot[left]
        successors = next_slot[right]
        merged = vocabulary.merged_ids[min_keys >> depth]
        slots[left], slots[right], next_slot[left], prev_slot[successors] = (
            merged,
            NO_TOKEN,
            successors,
            left,
        )
        update_trees(pieces, right - row_offsets, NO_RANK)
        update_trees(
            pieces, left - row_offsets, vocabulary.ranks(merged, slots[successors])
        )
        with_prev = np.flatnonzero(predecessors >= row_offsets)
        update_trees(
            pieces[with_prev],
            (predecessors - row_offsets)[with_prev],
            vocabulary.ranks(slots[predecessors[with_prev]], merged[with_prev]),
        )
    return slots[token_mask]


def _merge_single_piece(
    tokens: np.ndarray, depth: int, vocabulary: Vocabulary
) -> list[int]:
    """Apply BPE merges to a single long piece."""
    width, ranks = 1 << depth, vocabulary.rank_by_pair
    slots, tree = (
        array.tolist()
        for array in _build_merge_trees(
            tokens, np.array([len(tokens)]), depth, vocabulary
        )[:2]
    )
    prev_slot = list(range(-1, len(tokens)))
    next_slot = list(range(1, len(tokens) + 1))

    def update_tree(position: int) -> None:
        rank = ranks.get(pair_key(slots[position], slots[next_slot[position]]), NO_RANK)
        node = width + position
        min_key = rank << depth | position
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    while (rank := tree[1] >> depth) != NO_RANK:
        left = tree[1] & width - 1
        right = next_slot[left]
        slots[left], slots[right] = int(vocabulary.merged_ids[rank]), NO_TOKEN
        next_slot[left], prev_slot[next_slot[right]] = next_slot[right], left
        update_tree(right)
        update_tree(left)
        if left:
            update_tree(prev_slot[left])
    return slots[: len(tokens)]
