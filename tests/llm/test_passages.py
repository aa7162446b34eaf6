import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import passages
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.suffix_array import suffix_array
from tillhouse.operators.joins import lookup


def assert_matches_brute_force(actual: list, window_size: int) -> None:
    """Check the result against a brute-force count of every sliding window of `window_size` bytes."""
    texts = [(row.text or "").encode() for row in actual]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for row, text in zip(actual, texts):
        mask = bytearray(b"." * len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                mask[start : start + window_size] = b"x" * window_size
        retained_segments = [
            text[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        ]
        assert row.repeated_spans == [run.span() for run in re.finditer(b"x+", mask)]
        assert (row.n_bytes, row.n_removed, row.kept_bytes) == (
            len(text),
            mask.count(b"x"),
            b"".join(retained_segments),
        )
        assert row.clean_text == "".join(
            segment.decode(errors="ignore") for segment in retained_segments
        )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from([0, 1, 2]) | st.just(2**22), max_size=60))
def test_suffixes_are_sorted(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_removes_all_occurrences_of_repeats_of_at_least_200_bytes(spark):
    shared_passage = generate_text(1, 80)
    intra_doc_passage = generate_text(2, 50)
    long_text = generate_text(3, 40_000)
    at_threshold, below_threshold = (
        generate_text(size, 99).encode("ascii", "ignore").decode()[:size]
        for size in (200, 199)
    )
    texts = [
        *(
            f"{generate_text(seed, seed % 40)} {shared_passage} {generate_text(-seed - 99, seed % 9)}"
            for seed in range(10, 50)
        ),
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_threshold, below_threshold)
            for delimiter in "12"
        ),
        *(
            f"é{generate_text(6, 60)}é",
            f"ũ{generate_text(6, 60)}è",
            f"{intra_doc_passage} in between {intra_doc_passage}",
        ),
        *(
            "a" * 200,
            "b" * 201,
            "cd" * 101,
            generate_text(7, 60)[:150],
            generate_text(7, 60)[150:300],
            generate_text(7, 60),
        ),
        *(long_text, long_text[60_000:140_000], *EDGE_CASE_TEXTS),
    ]
    rows = [
        *enumerate(texts),
        (None, shared_passage),
        (None, generate_text(8, 70)),
        (0, generate_text(100, 70)),
        *[(999, generate_text(9, 70))] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "version", "found", "n_bytes", "start"
    )
    actual = remove_repeated_passages(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.version, row.found, row.start) for row in actual} == {("mine",) * 3}
    assert_matches_brute_force(actual, 200)


def test_oversized_partitions_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    docs_df = documents(
        spark,
        enumerate(
            [*texts, *texts[:5], *("c" * size for size in range(10, 60)), "\x00" * 40]
        ),
    )
    assert_matches_brute_force(
        remove_repeated_passages(docs_df, length=16, max_part_bytes=1500).collect(), 16
    )


def test_frequent_passage_does_not_produce_a_join_row_per_byte(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(*args):
        joined_df = lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(passages, "lookup", lookup_spy)
    # Repeat a synthetic phrase a different number of times in each document.
    texts = [
        f"{generate_text(seed, 20)} {'Ba den ki. ' * (100 + seed)}{generate_text(seed + 500, 20)}"
        for seed in range(80)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(
            documents(spark, enumerate(texts)), 200, 30_000
        ).collect(),
        200,
    )
    assert 0 < max(join_row_counts) < sum(map(len, texts)) / 50


def test_removes_substrings_repeated_only_across_partition_slices(spark):
    rng = random.Random(1)
    shared_substring = "0123456789abcdefghijklmnop"
    affixes = ["".join(rng.choices("uvwxyz", k=12)) for _ in range(600)]
    texts = [
        f"{prefix}{shared_substring}{suffix}"
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    assert_matches_brute_force(
        remove_repeated_passages(docs_df, length=32, max_part_bytes=400).collect(), 32
    )


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        remove_repeated_passages(documents(spark, []), length=0)
