"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each word is modelled as coming from one language, with a likelihood given by its byte n-grams. Expectation-
maximisation (EM) estimates the proportions of all languages. The top k languages are then refitted on their own,
and k increases for as long as the log-likelihood, minus a per-language penalty, improves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.hashing import mix_bits
from tillhouse.llm.tasks import Columns, annotate, blocks, prepare_session, utf8
from tillhouse.llm.texts import Texts, Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_HASH_BITS = 16
_SMOOTHING = 0.01
_ITERATIONS, _TOLERANCE = 50, 1e-3

# Limit how much a single word can count against a language, since it may be a proper noun or a loanword.
_MIN_LIKELIHOOD = 1e-4

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-gram bins. Uses 256 KB per language regardless of corpus size."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> Self:
        """Fit the model by counting n-grams per `lang` over all full texts, pre-aggregating before the shuffle.

        Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Raises
        `ValueError` if there are more than `max_languages` languages, which bounds the data collected and broadcast.
        """
        labelled_df = docs.filter(isnotnull("lang")).select(
            col("lang").cast("string").alias("lang"), utf8()
        )
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        prepare_session(docs.sparkSession)
        partial_counts = labelled_df.mapInArrow(
            lambda batches: _count_ngrams(languages, batches), "cell long, count long"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(languages), 1 << _HASH_BITS))
        counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        observed_indices = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[observed_indices] / counts[observed_indices].sum(
            axis=1, keepdims=True
        )
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << _HASH_BITS)
        return cls(
            tuple(languages[i] for i in observed_indices),
            np.log(smoothed).astype(np.float32),
        )

    def identify(self, docs: DataFrame, penalty: float = 3.0) -> DataFrame:
        """Add `languages`, the detected languages and their shares of the words, in descending order of share.

        `lang_pred` is the top language and `score` is its share; ties are broken alphabetically. Each additional
        language must improve the log-likelihood by `penalty` times the logarithm of the word count.
        Prediction uses only the text, without truncation. If the text is null or has no letters, or the model has
        no languages, the result is `und` with a score of 0. Rows are processed independently, regardless of id.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            [utf8()],
            lambda texts: broadcast_model.value._identify_block(texts, penalty),
            _RESULT_SCHEMA,
        )

    def _identify_block(self, texts: pa.Array, penalty: float) -> Columns:
        # The last column represents `und`, which is predicted only when every language has a zero share.
        shares = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            text_indices, evidence = self._evidence(Words.of(Texts.of(texts)))
            shares[text_indices, :-1] = select_languages(evidence, penalty).T
        order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        is_selected = shares > 0
        selected = pa.StructArray.from_arrays(
            [labels.take(order[is_selected]), shares[is_selected]], ["lang", "share"]
        )
        return {
            "lang_pred": labels.take(
                np.where(is_selected[:, 0], order[:, 0], len(self.languages))
            ),
            "score": shares[:, 0],
            "languages": to_list_array(
                selected, lengths_to_offsets(is_selected.sum(axis=1))
            ),
        }

    def _evidence(self, words: Words) -> tuple[np.ndarray, "Evidence"]:
        """Return the indices of texts that contain letters, along with their word likelihoods and counts."""
        normalised_words = _normalise_words(words)
        scores = np.zeros((len(self.languages), len(normalised_words)))
        for word_ids, bins in _ngrams(normalised_words):
            for language_index, log_probabilities in enumerate(self.log_probabilities):
                scores[language_index] += np.bincount(
                    word_ids, log_probabilities[bins], len(normalised_words)
                )
        # Every byte appears in n-grams of each order, so average over the orders to avoid overcounting.
        likelihoods = (
            np.exp((scores - scores.max(axis=0)) / _MAX_NGRAM_ORDER) + _MIN_LIKELIHOOD
        )
        occurrences = np.sort(
            (parent_indices(words.offsets) << 32 | words.ids)[
                normalised_words.lengths[words.ids] > 0
            ]
        )
        runs = run_offsets(occurrences)
        text_indices, word_ids = np.divmod(occurrences[runs[:-1]], 1 << 32)
        offsets = run_offsets(text_indices)
        return text_indices[offsets[:-1]], Evidence(
            likelihoods.take(word_ids, axis=1), np.diff(runs), offsets
        )


@dataclass(frozen=True)
class Evidence:
    """Likelihoods (one row per language) and occurrence counts for the distinct words of each text in a batch."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def take(self, text_indices: np.ndarray) -> Self:
        sizes = np.diff(self.offsets)[text_indices]
        word_indices = concat_ranges(self.offsets[text_indices], sizes)
        return type(self)(
            self.likelihoods.take(word_indices, axis=1),
            self.counts[word_indices],
            lengths_to_offsets(sizes),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        """Return the joint probability of each language and word, given one column of proportions per text."""
        return np.repeat(proportions, np.diff(self.offsets), axis=1) * self.likelihoods

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return self.per_text(self.counts * np.log(self.joint(proportions).sum(axis=0)))


def estimate_proportions(evidence: Evidence, initial_weights: np.ndarray) -> np.ndarray:
    """Run EM on each text until its language proportions converge. A proportion initialised to 0 stays at 0."""
    proportions = initial_weights / initial_weights.sum(axis=0)
    active = np.arange(initial_weights.shape[1])
    for _ in range(_ITERATIONS):
        if not len(active):
            break
        joint = evidence.joint(proportions[:, active])
        joint *= evidence.counts / joint.sum(axis=0)
        expected = evidence.per_text(joint)
        expected /= expected.sum(axis=0)
        unconverged = np.flatnonzero(
            np.abs(expected - proportions[:, active]).max(axis=0) > _TOLERANCE
        )
        proportions[:, active] = expected
        if len(unconverged) < len(active):
            evidence = evidence.take(unconverged)
            active = active[unconverged]
    return proportions


def select_languages(evidence: Evidence, penalty: float) -> np.ndarray:
    """Greedily select each text's languages and return their proportions, with 0 for unselected languages."""
    n_words = evidence.per_text(evidence.counts)
    full_mixture = estimate_proportions(
        evidence, np.ones((len(evidence.likelihoods), len(n_words)))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    best_proportions = np.zeros_like(full_mixture)
    best_scores = np.full(len(n_words), -np.inf)
    active = np.arange(len(n_words))
    for n_languages in range(1, len(full_mixture) + 1):
        proportions = estimate_proportions(
            evidence, (full_mixture * (ranks < n_languages))[:, active]
        )
        scores = evidence.log_likelihood(
            proportions
        ) - n_languages * penalty * np.log1p(n_words[active])
        improved = np.flatnonzero(scores > best_scores[active])
        evidence = evidence.take(improved)
        active = active[improved]
        best_proportions[:, active], best_scores[active] = (
            proportions[:, improved],
            scores[improved],
        )
    return best_proportions


def _normalise_words(words: Words) -> Texts:
    """Lowercase each distinct word, keep only letters and combining marks, and pad with a space on each side.

    Words with no letters become empty strings.
    """
    letters = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"[^\pL\pM]+", "")
    )
    padded = pc.binary_join_element_wise(" ", letters, " ", "")
    return Texts.of(pc.if_else(pc.match_substring_regex(letters, r"\pL"), padded, ""))


def _ngrams(normalised_words: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and hash bins of all n-grams, one n-gram order at a time."""
    word_ids = parent_indices(normalised_words.offsets)
    packed = np.ones(len(word_ids) + 1, np.uint64)
    for last_offset in range(_MAX_NGRAM_ORDER):
        packed = packed[:-1] << 8 | normalised_words.data[last_offset:]
        starts = np.flatnonzero(word_ids[: len(packed)] == word_ids[last_offset:])
        yield word_ids[starts], (mix_bits(packed[starts]) >> 64 - _HASH_BITS).astype(
            np.int64
        )


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << _HASH_BITS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in blocks(texts, 4 << 20):
                words = Words.of(Texts.of(texts[block]))
                word_counts = np.bincount(words.ids)
                for word_ids, bins in _ngrams(_normalise_words(words)):
                    counts[languages.index(language)] += np.bincount(
                        bins, word_counts[word_ids], 1 << _HASH_BITS
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells, "count": counts.ravel()[cells].astype(np.int64)}
    )
