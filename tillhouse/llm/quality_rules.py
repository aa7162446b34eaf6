"""Heuristic quality filtering: remove non-prose lines, then reject documents that lose too much content.

The order follows Raffel et al. (2020) and Penedo et al. (2023), so a good article is kept even when surrounded by
a menu and a cookie notice. Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import parent_indices, segment_sums
from tillhouse.llm.tasks import Columns, annotate, utf8
from tillhouse.llm.texts import Lines, Texts, Words, factorize_rows

# Characters that are rare in prose.
SYMBOLS = "#*$%&|<>"

# RE2 patterns. The first three are matched against single words, the rest against short lines, ignoring case.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*$|[。！？]"""
_NOISE = rf"[!?{SYMBOLS}]{{2}}"
_SEPARATOR = r"^(\|+|>+|/|::|[›•·→])$"
_MENU_ENTRY = (
    r"^\W*(home|menu|search|next|previous|back to top|skip to (main )?content|read more|share( this)?"
    r"|(log|sign) ?(in|out|up)|about us|contact us)[\s[:punct:]…»›→]*$"
)
_BOILERPLATE = (
    r"all rights reserved|copyright (©|\(c\)|\d{4})|© ?\d{4}|privacy policy|terms (of (use|service)|and conditions)"
    r"|cookie (policy|settings)|(uses?|accept( all)?|use of) cookies|enable javascript|javascript is (dis|not en)abled"
    r"|subscribe to our newsletter|click here to|lorem ipsum"
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long, lost_share double,
    clean_text string
"""


@dataclass(frozen=True)
class Rules:
    """Thresholds for the quality rules. Words are delimited by ASCII whitespace."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_separator_share: float = 0.2
    max_noise_share: float = 0.3
    max_notice_words: int = 30
    max_lost_share: float = 0.3
    boilerplate: str = _BOILERPLATE


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add `clean_text` (the text with failing lines removed), the `kept` flag and the underlying quality metrics.

    A non-blank line is removed if it fails any rule below, and counted in `n_<rule>_lines` for the first it fails:

    * navigation: too many of its words are separators such as `|`, or it is a single menu entry such as "Log in";
    * boilerplate: it has at most `max_notice_words` words and contains a phrase such as "all rights reserved";
    * punctuation: it has no terminal punctuation, or too many of its words contain symbol runs such as `!!` or `##`.

    The base metrics describe the original text: `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated
    trigram). `base_failed` is true if the text has too few words or too many repeated words. A document is kept
    unless `base_failed` is true or `lost_share`, the fraction of `word_chars` removed, exceeds its threshold.

    Values equal to a threshold pass. Null and empty texts have no words and an empty `clean_text`. Texts are never
    truncated. Rows are evaluated independently, regardless of id. Empty input returns no rows.
    """
    return annotate(docs, [utf8()], partial(_evaluate_rules, rules), _RESULT_SCHEMA)


def _evaluate_rules(rules: Rules, column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words, lines = Words.of(texts), Lines.of(texts)
    contents = lines.contents().arrow(pa.string())
    line_word_offsets = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.starts)
    )
    failures = _line_failures_by_rule(rules, contents, words, line_word_offsets)
    is_removed = np.logical_or.reduce(list(failures.values()))

    line_chars = segment_sums(
        pc.utf8_length(words.distinct).to_numpy()[words.ids], line_word_offsets
    )
    word_chars = segment_sums(line_chars, lines.offsets)
    removed_ratio = segment_sums(line_chars * is_removed, lines.offsets) / np.maximum(
        word_chars, 1
    )
    n_words = np.diff(words.offsets)
    n_repeat_words = segment_sums(_in_repeated_trigram(words), words.offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS.encode()])
        ),
        "n_dup_lines": segment_sums(
            _is_duplicate_line(contents, lines) & (line_chars > 0), lines.offsets
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_ratio <= rules.max_lost_share),
        **{
            f"n_{rule}_lines": segment_sums(mask, lines.offsets)
            for rule, mask in failures.items()
        },
        "lost_share": removed_ratio,
        "clean_text": lines.joined(~is_removed).arrow(pa.string()),
    }


def _line_failures_by_rule(
    rules: Rules, contents: pa.Array, words: Words, line_word_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a mask of failing lines per rule, attributing each line only to the first rule it fails."""
    n_words = np.diff(line_word_offsets)
    is_short = (n_words > 0) & (n_words <= rules.max_notice_words)
    short_lines = contents.filter(is_short)

    def word_match_ratio(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(words.distinct, pattern).to_numpy(
            zero_copy_only=False
        )
        return segment_sums(matches[words.ids], line_word_offsets) / np.maximum(
            n_words, 1
        )

    def match_short_lines(pattern: str) -> np.ndarray:
        matches = np.zeros(len(contents), bool)
        matches[is_short] = pc.match_substring_regex(
            short_lines, pattern, ignore_case=True
        )
        return matches

    navigation = (
        word_match_ratio(_SEPARATOR) > rules.max_separator_share
    ) | match_short_lines(_MENU_ENTRY)
    boilerplate = match_short_lines(rules.boilerplate) & ~navigation
    lacks_sentence_end = (n_words > 0) & (word_match_ratio(_SENTENCE_END) == 0)
    punctuation = (
        (lacks_sentence_end | (word_match_ratio(_NOISE) > rules.max_noise_share))
        & ~navigation
        & ~boilerplate
    )
    return {
        "navigation": navigation,
        "boilerplate": boilerplate,
        "punctuation": punctuation,
    }


def _is_duplicate_line(contents: pa.Array, lines: Lines) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same text."""
    line_ids = factorize_rows(
        parent_indices(lines.offsets), contents.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of words that belong to a trigram occurring more than once in the same text."""
    text_indices = parent_indices(words.offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = factorize_rows(
        text_indices[starts], *(words.ids[starts + shift] for shift in range(3))
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated
