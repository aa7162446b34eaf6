import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, sqrt

from tillhouse.llm.arrays import lengths_to_offsets, iter_chunks
from tillhouse.llm.hashing import RollingHash
from tillhouse.llm.tasks import map_groups
from tillhouse.llm.texts import Lines, Texts, Words, factorize_rows
from tillhouse.session import temporary_settings

TEXT_BLOCKS = st.lists(st.text("ab é\n\t\x0c\x1c", max_size=12), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXT_BLOCKS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.of(Texts.of(pa.array(["skipped", *texts])[1:]))
    actual = np.split(
        words.distinct.take(words.ids).to_numpy(zero_copy_only=False),
        words.offsets[1:-1],
    )
    assert [[word.encode() for word in row] for row in actual] == [
        text.encode().split() for text in texts
    ]


@settings(deadline=None)
@given(TEXT_BLOCKS, st.randoms())
def test_joins_retained_lines_with_newlines(texts, rng):
    lines = Lines.of(Texts.of(pa.array(texts)))
    flagged_lines = [
        [(line, rng.random() < 0.6) for line in text.split("\n")] for text in texts
    ]
    assert [line.decode() for line in lines.contents()] == [
        line for row in flagged_lines for line, _ in row
    ]
    joined = lines.joined(np.array([keep for row in flagged_lines for _, keep in row]))
    assert [text.decode() for text in joined] == [
        "\n".join(line for line, keep in row if keep) for row in flagged_lines
    ]


def test_chunks_cover_all_rows_and_isolate_oversized_lists():
    offsets = lengths_to_offsets(np.array([2, 2, 9, 0, 4, 1]))
    assert list(iter_chunks(offsets, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_factorize_rows_does_not_overflow():
    columns = [
        np.array([0, 2**40, 0]),
        np.array([2**40 - 1] * 3),
        np.array([2**40 - 1] * 3),
    ]
    assert factorize_rows(*columns).tolist() == [0, 1, 0]


def test_rolling_hash_is_position_independent():
    rolling_hash = RollingHash(np.frombuffer(b"abcxxabcabd", np.uint8))
    hashes = rolling_hash.windows(3)
    assert (
        hashes[0]
        == hashes[5]
        == rolling_hash.between(np.array([5]), np.array([8]))[0]
        != hashes[8]
    )


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    df = spark.range(100).select(floor(sqrt("id")).alias("key"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        actual = map_groups(
            df, ["key"], compute_group_sizes, "key long, size long"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(10)]
