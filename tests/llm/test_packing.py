from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import add_conflicting_columns
from tillhouse.llm.packing import (
    split_into_chunks,
    assign_bucket_positions,
    write_buckets,
)

EOS_TOKEN_ID = 1


def create_token_df(spark, doc_sizes):
    rows = [
        (
            doc_id,
            None if size is None else np.arange(2, size + 2, dtype="<u4").tobytes(),
        )
        for doc_id, size in doc_sizes
    ]
    return spark.createDataFrame(rows, "doc_id long, token_ids binary")


def test_documents_are_split_into_power_of_two_chunks(spark):
    doc_sizes = [(0, None), (1, 0), (2, 12), (3, 63), (4, 64), (5, 64 * 3000 + 5)]
    tokens_df = add_conflicting_columns(
        create_token_df(spark, doc_sizes), "start", "bucket"
    )
    actual = (
        assign_bucket_positions(split_into_chunks(tokens_df, EOS_TOKEN_ID, 64))
        .orderBy("doc_id", "start")
        .collect()
    )
    expected_lengths = {
        0: [1],
        1: [1],
        2: [8, 4, 1],
        3: [64],
        4: [64, 1],
        5: [64] * 3000 + [4, 2],
    }
    for doc_id, size in doc_sizes:
        chunks = [row for row in actual if row.doc_id == doc_id]
        token_ids = [*range(2, (size or 0) + 2), EOS_TOKEN_ID]
        assert [row.length for row in chunks] == expected_lengths[doc_id]
        assert (
            np.frombuffer(b"".join(row.token_ids for row in chunks), "<u4").tolist()
            == token_ids
        )
        assert [row.start for row in chunks] == np.cumsum(
            [0, *expected_lengths[doc_id][:-1]]
        ).tolist()
        assert {
            (row.doc_tokens, row.offset, 2**row.bucket - row.length) for row in chunks
        } == {(len(token_ids), 0, 0)}
    sorted_rows = sorted(actual, key=lambda row: row.sequence_id)
    bucket_counts = Counter(row.bucket for row in actual)
    assert [row.sequence_id for row in sorted_rows] == list(range(len(actual)))
    assert [(r.bucket, r.position) for r in sorted_rows] == [
        (b, n) for b in sorted(bucket_counts) for n in range(bucket_counts[b])
    ]


def test_positions_are_independent_of_partitioning_and_duplicates_are_preserved(spark):
    tokens_df = create_token_df(
        spark,
        [
            (None, 2),
            (None, 2),
            (7, 2),
            (7, 2),
            *((doc_id, doc_id) for doc_id in range(10, 40)),
        ],
    )
    results = [
        assign_bucket_positions(
            add_conflicting_columns(
                split_into_chunks(df, EOS_TOKEN_ID, 8), "slice", "offset"
            )
        )
        .orderBy("sequence_id")
        .collect()
        for df in (tokens_df.coalesce(1), tokens_df.repartition(5))
    ]
    assert results[0] == results[1]
    assert Counter(row.doc_id for row in results[0] if row.doc_tokens == 3) == {
        None: 4,
        7: 4,
    }
    assert {(row.slice, row.offset) for row in results[0]} == {("mine", 0)}


def test_write_buckets_partitions_output_by_length(spark, tmp_path):
    write_buckets(
        assign_bucket_positions(
            split_into_chunks(create_token_df(spark, [(0, 5)]), None)
        ),
        str(tmp_path / "packed"),
    )
    assert sorted(path.name for path in (tmp_path / "packed").glob("length=*")) == [
        "length=1",
        "length=4",
    ]


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        assign_bucket_positions(
            split_into_chunks(create_token_df(spark, []), EOS_TOKEN_ID)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        split_into_chunks(create_token_df(spark, []), EOS_TOKEN_ID, 1000)
