"""Document quality classifier using attention-based multiple instance learning.

Each document is a bag of passages with a single label, so one bad passage can determine the score without being
averaged out. The network is trained on a bounded sample and then scores the corpus in one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.attention import Bags, ForwardPass, TrainingConfig, Weights, fit
from tillhouse.llm.tasks import Columns, annotate, map_blocks, utf8
from tillhouse.llm.texts import Texts, Words, factorize_rows
from tillhouse.sources.scratch import materialise, scratch_scope

PASSAGE_WORDS = 64
MAX_DOCUMENTS = 8_000
MAX_PASSAGES = 80_000

# Features per passage: byte frequencies, hashed word frequencies, and five repetition and length statistics.
_WORD_BINS = 128
_NUM_FEATURES = 256 + _WORD_BINS + 5
_QUANTISATION_LEVELS = 255


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier, holding the attention network's weights (about 100 KB)."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_DOCUMENTS,
        max_passages: int = MAX_PASSAGES,
        training: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on the text of documents that have a `quality` of 0 or 1 in `labels`.

        Up to `max_documents` labelled documents are sampled in order of their hashed id. A document is included
        only if all its passages fit in the remaining `max_passages` budget (389 bytes per passage). Null ids and
        other label values are ignored. Duplicate ids count once, using the minimum text and the mean label.
        With no labelled documents, the model scores everything 0.5.
        """
        targets = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        matched_targets = targets.join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        )
        sort_hash = xxhash64(col("doc_id").cast("long"), lit(training.seed))
        sampled_targets = matched_targets.orderBy(sort_hash, "doc_id").limit(
            max_documents
        )
        texts = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_targets), "doc_id")
            .select("doc_id", "label", utf8())
        )
        deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        with scratch_scope():
            features = materialise(
                map_blocks(
                    deduplicated,
                    "text",
                    _extract_features,
                    "doc_id long, label double, bag binary",
                )
            )
            bag_sizes = features.select(
                sort_hash, "doc_id", length("bag") / _NUM_FEATURES
            ).collect()
            excluded_ids = list(_doc_ids_over_budget(sorted(bag_sizes), max_passages))
            sample = (
                features.filter(~col("doc_id").isin(excluded_ids))
                .toArrow()
                .sort_by("doc_id")
            )
        packed = Texts.of(sample["bag"].combine_chunks())
        bags = _QuantisedBags(
            packed.data.reshape(-1, _NUM_FEATURES), packed.offsets // _NUM_FEATURES
        )
        return cls(fit(bags, sample["label"].to_numpy(), training))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1, based only on the text's passages. Higher means label 1 is more likely.

        Also adds `n_passages`, `key_passage` (the zero-based index of the passage with the highest attention, taking
        the first on ties) and `key_attention` (its weight). Null or empty text counts as one empty passage. Rows are
        scored independently, regardless of id. Empty input returns no rows.
        """
        schema = "score double, n_passages long, key_passage long, key_attention double"
        return annotate(docs, [utf8()], self._score_block, schema)

    def _score_block(self, texts: pa.Array) -> Columns:
        features, offsets = passage_features(Texts.of(texts))
        result = ForwardPass(
            self.weights, Bags(features / _QUANTISATION_LEVELS, offsets)
        )
        top_passages = np.lexsort([-result.attention, parent_indices(offsets)])[
            offsets[:-1]
        ]
        return {
            "score": result.scores,
            "n_passages": np.diff(offsets),
            "key_passage": top_passages - offsets[:-1],
            "key_attention": result.attention[top_passages],
        }


class _QuantisedBags(Bags):
    """Bags that store features as bytes and dequantise them one batch at a time."""

    def take(self, indices: np.ndarray) -> Bags:
        batch = super().take(indices)
        return Bags(batch.features / _QUANTISATION_LEVELS, batch.offsets)


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint8 feature matrix with one row per passage, and the offsets of each text's passages.

    Texts are split at word starts into the fewest roughly equal passages of at most PASSAGE_WORDS words.
    """
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    text_indices = parent_indices(offsets)
    positions = concat_ranges(0, n_passages)
    word_offsets = np.append(
        words.offsets[text_indices]
        + positions * n_words[text_indices] // n_passages[text_indices],
        len(words.ids),
    )
    byte_offsets = np.append(words.starts, len(texts.data))[word_offsets]
    byte_offsets[offsets] = texts.offsets

    passage_indices = parent_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    bigram_starts = np.flatnonzero(passage_indices[1:] == passage_indices[:-1])
    trigram_starts = np.flatnonzero(passage_indices[2:] == passage_indices[:-2])
    trigram_ids = factorize_rows(
        text_indices[passage_indices[trigram_starts]],
        *(words.ids[trigram_starts + shift] for shift in range(3)),
    )
    sorted_keys = np.sort(passage_indices << 32 | words.ids)
    indices_by_metric = [
        sorted_keys[run_offsets(sorted_keys)[:-1]] >> 32,
        passage_indices[
            bigram_starts[words.ids[bigram_starts] == words.ids[bigram_starts + 1]]
        ],
        passage_indices[trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]],
    ]
    ratios = np.column_stack(
        [
            _histograms(texts.data, byte_offsets, 256),
            _histograms(
                (words.hashes() % _WORD_BINS).astype(np.int64), word_offsets, _WORD_BINS
            ),
            *(
                np.bincount(indices, minlength=len(word_counts))
                / np.maximum(word_counts, 1)
                for indices in indices_by_metric
            ),
            word_counts / np.maximum(np.diff(byte_offsets), 1),
            word_counts / PASSAGE_WORDS,
        ]
    )
    return np.rint(np.sqrt(ratios) * _QUANTISATION_LEVELS).astype(np.uint8), offsets


def _histograms(values: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        np.repeat(np.arange(len(sizes)) * bins, sizes) + values,
        minlength=len(sizes) * bins,
    )
    return counts.reshape(-1, bins) / np.maximum(sizes, 1)[:, None]


def _extract_features(docs: pa.RecordBatch) -> Iterator[Columns]:
    features, offsets = passage_features(Texts.of(docs["text"]))
    yield {
        "doc_id": docs["doc_id"],
        "label": docs["label"],
        "bag": Texts(features.ravel(), offsets * _NUM_FEATURES).arrow(),
    }


def _doc_ids_over_budget(
    bag_sizes: list[tuple[int, int, float]], budget: float
) -> Iterator[int]:
    for _, doc_id, n_passages in bag_sizes:
        if n_passages <= budget:
            budget -= n_passages
        else:
            yield doc_id
