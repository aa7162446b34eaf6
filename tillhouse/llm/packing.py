"""Training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, and the remainder is split by the binary representation of its
length. Every chunk becomes one sequence and is bucketed by length. Each batch is sampled from a single bucket, so
no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit, xxhash64

from tillhouse.functions.literals import collection_literal
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.numbering import shuffled_positions
from tillhouse.llm.tasks import Columns, map_blocks
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokens import TOKEN_TYPE
from tillhouse.sources.scratch import materialise

MAX_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, bucket int, token_ids binary"


def split_into_chunks(
    encoded: DataFrame, eos_token_id: int | None, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Append `eos_token_id` to each row's `token_ids` and split them into chunks with power-of-two lengths.

    Returns one row per chunk, longest first: `doc_id`, `start` and `length` in tokens, `doc_tokens`, `bucket`
    (log2 of the length) and `token_ids`. Other columns are dropped. Every token belongs to exactly one chunk,
    regardless of document length. Null and empty documents contain only the EOS token. Each row is treated as a
    separate document, even if its id is null or duplicated.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    eos_bytes = np.array(
        [] if eos_token_id is None else [eos_token_id], TOKEN_TYPE
    ).tobytes()
    tokens_with_eos = concat(coalesce("token_ids", lit(b"")), lit(eos_bytes)).alias(
        "token_ids"
    )
    documents = encoded.select(
        col("doc_id").cast("long").alias("doc_id"), tokens_with_eos
    )
    return map_blocks(
        documents, "token_ids", partial(_chunk_documents, max_length), _PIECE_SCHEMA
    )


def assign_bucket_positions(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Turn each chunk into a sequence by adding its `position` in its bucket, a `sequence_id` and an `offset` of 0.

    Positions and ids are contiguous from 0. Ids are assigned by bucket, from the shortest length to the longest.
    Each bucket is shuffled deterministically by `seed`, with chunks of duplicate rows adjacent. The chunks are
    materialised once, so drop `token_ids` first if only the layout is needed. Empty input returns no rows.
    """
    materialised = materialise(chunks)
    bucket_sizes = dict(materialised.groupBy("bucket").count().collect())
    bucket_offsets = list(
        accumulate(
            (
                bucket_sizes.get(bucket, 0)
                for bucket in range(max(bucket_sizes, default=0))
            ),
            initial=0,
        )
    )
    sort_hash = xxhash64("doc_id", "start", "doc_tokens", lit(seed))
    numbered = shuffled_positions(
        materialised, "bucket", sort_hash, ["doc_id", "start"], "position"
    )
    sequence_id = get(
        collection_literal(bucket_offsets, "array<bigint>"), "bucket"
    ) + col("position")
    return numbered.withColumns(
        {"sequence_id": sequence_id, "offset": lit(0).cast("long")}
    )


def write_buckets(sequences: DataFrame, location: str) -> None:
    """Write sequences to a new location, partitioned by length so that any file can be batched without padding."""
    sequences.sortWithinPartitions("length", "position").write.partitionBy(
        "length"
    ).parquet(location)


def _chunk_documents(max_length: int, documents: pa.RecordBatch) -> Iterator[Columns]:
    packed = Texts.of(documents["token_ids"])
    doc_tokens = packed.lengths // TOKEN_TYPE.itemsize
    buckets = np.arange(max_length.bit_length())[::-1]
    chunk_counts = doc_tokens[:, None] >> buckets
    chunk_counts[:, 1:] &= 1
    chunk_buckets = np.repeat(np.tile(buckets, len(packed)), chunk_counts.ravel())
    doc_indices = np.repeat(np.arange(len(packed)), chunk_counts.sum(axis=1))
    offsets = lengths_to_offsets(1 << chunk_buckets)
    yield {
        "doc_id": documents["doc_id"].take(doc_indices),
        "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_indices],
        "length": 1 << chunk_buckets,
        "doc_tokens": doc_tokens[doc_indices],
        "bucket": chunk_buckets,
        "token_ids": Texts(packed.data, offsets * TOKEN_TYPE.itemsize).arrow(),
    }
