import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm.lines import LineMatchConfig, remove_repeated_lines
from tillhouse.llm.texts import Texts
from tillhouse.llm.variants import Variants, is_within_edits


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def is_match(left: str, right: str, config: LineMatchConfig) -> bool:
    is_comparable = (
        min(len(left), len(right)) >= config.min_chars
        and abs(len(left) - len(right)) <= config.max_edits
    )
    return (
        left == right
        or is_comparable
        and edit_distance(left, right) <= config.max_edits
    )


def corpus() -> list[str | None]:
    rng = random.Random(0)

    def generate_line() -> str:
        seed = rng.randrange(25)
        text = generate_text(seed, 1 + seed % 6)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "x", "é", "🙂"])
                + text[position + rng.randrange(2) :]
            )
        return text

    return [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(60)
    ] + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@settings(deadline=None, max_examples=300)
@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_strings_share_a_variant_iff_within_max_edit_distance(left, right, max_edits):
    def has_shared_key(variants: Variants) -> bool:
        return bool(
            set(variants.keys()[variants.string == 0])
            & set(variants.keys()[variants.string == 1])
        )

    coarse_variants = Variants.of(Texts.of(pa.array([left, right])), max_edits).opened(
        3
    )
    is_close = edit_distance(left, right) <= max_edits
    assert (
        has_shared_key(coarse_variants.opened())
        == is_within_edits(left, right, max_edits)
        == is_close
    )
    assert has_shared_key(coarse_variants) or not is_close


@pytest.mark.parametrize(
    "bound", [LineMatchConfig(), LineMatchConfig(max_edits=2, min_chars=0)]
)
def test_removed_lines_match_brute_force(spark, as_if_large, bound):
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, enumerate(corpus())), bound)
    )
    seen_lines = set()
    for doc_id, text in enumerate(corpus()):
        lines, removed_indices = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            if line.encode().split():
                removed_indices += [index] * any(
                    is_match(line, seen_line, bound) for seen_line in seen_lines
                )
                seen_lines.add(line)
        expected_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        assert actual[doc_id][2:] == (removed_indices, len(lines), expected_text)


def test_handles_long_lines_edge_case_ids_and_conflicting_columns(spark):
    long_line = generate_text(1, 100_000)
    rows = [
        (None, "first"),
        *[(1, "first\nsecond")] * 2,
        (2, long_line),
        (3, f"{long_line[:-9]}#{long_line[-9:]}\nend"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (4, f"##{long_line}")]),
        "version",
        "found",
        "found_id",
        "clean_text",
    )
    actual = remove_repeated_lines(docs_df).orderBy("doc_id").collect()
    assert [row.clean_text for row in actual] == [
        "first",
        "second",
        "second",
        long_line,
        "end",
        f"##{long_line}",
    ]
    assert {(row.version, row.found, row.found_id, row["a.b c"]) for row in actual} == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
