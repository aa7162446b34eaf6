import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_conflicting_columns,
    words,
)
from tests.llm.graphs import reference_connected_components
from tillhouse.llm import candidates
from tillhouse.llm.minhash import (
    OddSketches,
    drop_near_duplicates,
    group_near_duplicates,
)


def shingles(text: str | None, shingle_size: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def apply_random_edits(tokens: list[str], seed: int, num_edits: int) -> list[str]:
    edit_positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    return [
        f"new{seed}" if position in edit_positions else token
        for position, token in enumerate(tokens)
    ]


def corpus() -> list[str | None]:
    unique_tokens = [f"w{n}" for n in range(104)]
    edit_chain = [words(3, 150)]
    long_doc = words(4, 120_000)
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    near_duplicates = [apply_random_edits(words(1, 200), seed, 1) for seed in range(40)]
    borderline_docs = [
        apply_random_edits(words(2, 120), seed, 1 + seed % 3) for seed in range(70)
    ]
    threshold_docs = [unique_tokens, unique_tokens[:84], unique_tokens[21:]]
    token_lists = [
        *near_duplicates,
        *borderline_docs,
        *edit_chain,
        *threshold_docs,
        long_doc,
        apply_random_edits(long_doc, 0, 50),
        *[words(5, 30)] * 25,
    ]
    texts = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords\n",
        "two words more",
        "É",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_near_duplicate_groups_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_LOAD", 10)
    shingle_sets = [shingles(text, 5) for text in corpus()]
    edges = [
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(shingle_sets), 2)
        if meets_jaccard_threshold(left, right)
    ]
    expected = reference_connected_components(range(len(shingle_sets)), edges)
    actual = collect_by_id(group_near_duplicates(documents(spark, enumerate(corpus()))))
    assert {n: row[2:] for n, row in actual.items()} == {
        n: (len(shingle_sets[n]), root, n == root) for n, root in expected.items()
    }


def meets_jaccard_threshold(left: set, right: set) -> bool:
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= 80 * (
        len(left) + len(right) - intersection_size
    )


@pytest.mark.parametrize("edits", [0, 3, 10, 20])
def test_odd_sketches_estimate_high_similarities(edits):
    sketcher, errors = OddSketches(), []
    for seed in range(20):
        texts = [
            " ".join(words(seed, 1000)),
            " ".join(apply_random_edits(words(seed, 1000), seed, edits)),
        ]
        (signatures,) = sketcher.sign(pa.record_batch({"id": [0, 1], "payload": texts}))
        distance = np.bitwise_count(
            np.bitwise_xor(*signatures["sketch"].to_pylist()).view(np.uint64)
        ).sum()
        left, right = (shingles(text, 5) for text in texts)
        errors.append(
            sketcher.similarity(distance) - len(left & right) / len(left | right)
        )
        assert distance <= sketcher.max_distance
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (3, "z"),
        (3, "a b c"),
        (None, "a b c"),
        (4, None),
        (5, "z"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "id", "found", "record", "payload", "kept"
    )
    actual = group_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in actual
    ] == [
        (None, None, None, True),
        (1, 1, 1, True),
        *[(2, 1, 1, False)] * 2,
        *[(3, 1, 1, False)] * 2,
        (4, 0, 4, True),
        (5, 1, 5, True),
    ]
    assert {
        (row.id, row.found, row.record, row.payload, row["a.b c"]) for row in actual
    } == {("mine",) * 5}


def test_deduplication_keeps_one_copy_regardless_of_row_order(spark, as_if_large):
    rows = [
        *[(1, "a b c", {"site": str(n)}) for n in range(9)],
        *[(2, "A b c", None), (3, None, None)] * 2,
    ]
    rows += [
        (4, "x", None),
        (4, "y", None),
        (None, "z", None),
        (None, "z", None),
        (None, "w", None),
    ]

    def deduplicate(input_rows: list) -> list:
        docs_df = spark.createDataFrame(
            input_rows, "doc_id long, text string, notes map<string, string>"
        )
        docs_df = add_conflicting_columns(docs_df, "row", "goes", "found", "id")
        result_df = drop_near_duplicates(docs_df)
        assert result_df.dtypes == docs_df.dtypes
        return result_df.orderBy("doc_id", "text").collect()

    actual = deduplicate(rows)
    assert [row[:2] for row in actual] == [
        (None, "w"),
        (None, "z"),
        (1, "a b c"),
        (3, None),
        (4, "x"),
        (4, "y"),
    ]
    assert actual == deduplicate(rows[::-1])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert group_near_duplicates(documents(spark, [])).collect() == []
