import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tillhouse.llm.quality_rules import Rules, apply_rules

ARTICLE = f"{generate_text(1, 90)}\n\n{generate_text(2, 90)}"
# Synthetic web page boilerplate.
MENU, NOTICE, NOISE = (
    "Home | News | Shop | Help",
    "We use cookies to improve this site.",
    "BUY!! NOW!! ### cheap.",
)
CASES = {
    "clean": ARTICLE,
    "framed": f"{MENU}\nLog in\n{ARTICLE}\n{NOTICE}\n{NOISE}\nloose keywords",
    "mostly_menu": f"{' | '.join(words(3, 80))}\n{generate_text(4, 60)}",
    "about_cookies": f"{generate_text(5, 60)} They use cookies.",
    "looping": "Round and round it goes. " * 30,
    "just_enough": generate_text(6, 50),
    "too_short": generate_text(6, 49),
    "echoes": "a b\n \na b\n \na b \n#*$%&|<>\na b",
    "long": "\n".join(generate_text(seed % 1900, 100) for seed in range(2000)),
}


def compute_base_metrics(text: str) -> tuple:
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    tokens = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def judged(spark) -> list:
    rows = [
        *enumerate([*CASES.values(), *EDGE_CASE_TEXTS]),
        (None, ARTICLE),
        (0, ARTICLE),
    ]
    return apply_rules(
        add_conflicting_columns(documents(spark, rows), "kept", "record")
    ).collect()


def test_base_metrics_match_python_reference(judged):
    for row in judged:
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == compute_base_metrics(row.text or "")


def test_removes_failing_lines_and_preserves_article(judged):
    row = dict(zip(CASES, judged))["framed"]
    assert (row.clean_text, row.kept) == (ARTICLE, True)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.lost_share == pytest.approx(
        1 - compute_base_metrics(ARTICLE)[1] / row.word_chars
    )


def test_rejects_documents_on_lost_share_or_base_metrics(judged):
    rows_by_case = dict(zip(CASES, judged))
    assert {name for name, row in rows_by_case.items() if not row.kept} == {
        "mostly_menu",
        "looping",
        "too_short",
        "echoes",
    }
    assert not rows_by_case["mostly_menu"].base_failed
    assert all(
        rows_by_case[name].clean_text == CASES[name]
        for name in ("clean", "about_cookies", "long")
    )


def test_handles_null_ids_duplicate_ids_and_empty_text(judged):
    assert [(row.doc_id, row.kept, row.record) for row in judged[-2:]] == [
        (None, True, "mine"),
        (0, True, "mine"),
    ]
    assert [
        (row.kept, row.clean_text, row.lost_share) for row in judged if not row.text
    ] == [(False, "", 0.0)] * 2


def test_max_lost_share_is_inclusive(spark):
    docs_df = documents(spark, [(0, "Abcde.\nxy"), (1, "Abcd.\nxy")])
    assert [
        row.kept
        for row in apply_rules(
            docs_df, Rules(min_words=1, max_lost_share=0.25)
        ).collect()
    ] == [True, False]
    assert apply_rules(documents(spark, [])).collect() == []
