"""A DataFrame-backed Bloom filter that can be built, stored and probed in parallel at any size.

This is a split-block filter (Putze, Sanders and Singler, 2007): a value hashes to one block of eight
64-bit words and sets one bit in each. At 12 bits per value, the false positive rate is about 0.5%.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.functions.conditions import all_of

BITS_PER_VALUE = 12
_WORDS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with `block_count` blocks, stored in `blocks` as one row per non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str, capacity: int) -> Self:
        """Build a filter from the column's values, sized for `capacity` distinct values."""
        block_count = capacity * BITS_PER_VALUE // (64 * len(_WORDS)) + 1
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()]
        return cls(
            df.groupBy(_block_index(column, block_count)).agg(*words), block_count
        )

    def probe(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Return the column's distinct values with a membership flag, `flag_col`, that has no false negatives."""
        values_df = (
            df.select(column)
            .distinct()
            .select(column, _block_index(column, self.block_count))
        )
        is_set = all_of(
            col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
        )
        return values_df.join(self.blocks, "block", "left").select(
            column, is_set.eqNullSafe(True).alias(flag_col)
        )

    def screen(self, df: DataFrame, value: Column, flag_col: str) -> DataFrame:
        """Add the membership flag to every row without a shuffle. The filter is broadcast, so limit its capacity."""
        blocks_df = broadcast(self.blocks.select(struct("*").alias(flag_col)))
        block = col(flag_col)
        is_set = all_of(
            block[word].bitwiseAND(mask) != 0
            for word, mask in _bit_masks(value).items()
        )
        joined_df = df.join(
            blocks_df, _block_index(value, self.block_count) == block["block"], "left"
        )
        return joined_df.withColumn(flag_col, is_set.eqNullSafe(True))


def _block_index(column: str | Column, block_count: int) -> Column:
    return pmod(xxhash64(column), lit(block_count)).alias("block")


def _bit_masks(column: str | Column) -> dict[str, Column]:
    """Return the value's single-bit mask for each word, using six bits of a second hash per word."""
    bit_hash = xxhash64(lit("bits"), column)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft", one, shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        for index, word in enumerate(_WORDS)
    }
