"""Near-duplicate document detection using MinHash with odd sketches (Mitzenmacher, Pagh and Pham, 2014).

LSH bands of MinHash samples generate candidate pairs. Each sample also flips one bit in a bitmap, the odd sketch.
Equal samples cancel in the XOR of two sketches, so the result reflects only the samples that differ, and its
population count estimates high similarities far more accurately than the same number of raw sample bits would.
Candidates whose estimate reaches the threshold, within an error margin, are verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct, xxhash64
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.candidates import (
    BYTES_PER_LOAD_UNIT,
    SIGNATURE_SCHEMA,
    Pairs,
    build_similarity_graph,
)
from tillhouse.llm.groups import (
    join_components,
    deduplicate_payloads,
    find_duplicate_ids,
)
from tillhouse.llm.hashing import combine, mix_bits
from tillhouse.llm.sieve import sparse_left_join
from tillhouse.llm.tasks import Columns, map_blocks, unique_column_name, utf8
from tillhouse.llm.texts import Texts, Words, factorize_rows
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialise, run_with_cleanup

# A pair exactly at the threshold is filtered out only if its sketch estimate is this many standard deviations low.
_NUM_STD_DEVS = 5


@dataclass(frozen=True)
class OddSketches:
    """Jaccard similarity over word shingles. The defaults miss about 1 in 170,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    band_count: int = 40
    band_samples: int = 6
    sketch_bits: int = 512
    crowd: int = 8
    seed: int = 0

    band_bytes = 8
    meets_by_chance = False

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "needs a threshold in (0, 1], a word or more per shingle, and a multiple of 64 bits"
            )

    @property
    def sample_count(self) -> int:
        return self.band_count * self.band_samples

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.sample_count) * np.log(parity_bias), 0
        )

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance whose estimated similarity is within the error margin of the threshold."""
        n_samples = self.sample_count
        n_bits = self.sketch_bits
        fill_factor = 8 * n_samples * (1 - self.threshold) / n_bits
        sampling_variance = self.threshold * (1 - self.threshold) / n_samples
        sketch_variance = (
            n_bits * (math.expm1(fill_factor) - fill_factor) / (4 * n_samples) ** 2
        )
        min_similarity = self.threshold - _NUM_STD_DEVS * math.sqrt(
            sampling_variance + sketch_variance
        )
        return int(
            np.flatnonzero(self.similarity(np.arange(n_bits + 1)) >= min_similarity)[-1]
        )

    def sign(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Compute signatures for documents that contain at least one word."""
        texts = Texts.of(docs["payload"])
        words = _lowercase_words(texts)
        columns, offsets = self._shingles(words, words.hashes())
        shingle_sets = _to_sorted_sets(combine(*columns), offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        if not len(non_empty):
            return
        sizes = np.array([len(shingle_sets[i]) for i in non_empty])
        samples = self._samples(
            np.concatenate(shingle_sets), lengths_to_offsets(sizes)[:-1]
        )
        bands = combine(*samples.reshape(self.band_samples, self.band_count, -1)).T
        bit_indices = (samples % self.sketch_bits).astype(np.int64) + np.arange(
            len(non_empty)
        ) * self.sketch_bits
        sketches = np.packbits(
            np.bincount(
                bit_indices.ravel(), minlength=len(non_empty) * self.sketch_bits
            )
            & 1
        )
        yield {
            "id": docs["id"].take(non_empty),
            "digest": [xxh3_128_digest(shingle_sets[i]) for i in non_empty],
            "bands": [row.tobytes() for row in bands],
            "sketch": to_list_array(
                sketches.view(np.int64),
                np.arange(len(non_empty) + 1) * (self.sketch_bits // 64),
            ),
            "load": 1 + texts.lengths[non_empty] // BYTES_PER_LOAD_UNIT,
            "n_shingles": sizes,
        }

    def is_anchored(self, payloads: pa.Array, anchors: pa.Array) -> np.ndarray:
        shingle_sets = self._exact_sets(pa.concat_arrays([payloads, anchors]))
        return np.fromiter(
            map(self._is_similar, shingle_sets, shingle_sets[len(payloads) :]), bool
        )

    def confirm(self, batch: pa.RecordBatch, candidates: Iterator[Pairs]) -> Columns:
        """Verify candidate pairs in ascending order of sketch distance, skipping pairs that are already connected."""
        shingle_sets = self._exact_sets(batch["payload"])
        labels = batch["label"].to_numpy().tolist()
        parents = dict(zip(labels, labels))

        def find_root(label: int) -> int:
            while parents[label] != label:
                parents[label] = label = parents[parents[label]]
            return label

        for left_indices, right_indices, distances in candidates:
            order = np.argsort(distances)
            for left, right in zip(
                left_indices[order].tolist(), right_indices[order].tolist()
            ):
                roots = find_root(labels[left]), find_root(labels[right])
                if roots[0] != roots[1] and self._is_similar(
                    shingle_sets[left], shingle_sets[right]
                ):
                    parents[max(roots)] = min(roots)
        merged_labels = [label for label, parent in parents.items() if label != parent]
        return {
            "id": merged_labels,
            "partner": [find_root(label) for label in merged_labels],
        }

    def _shingles(
        self, words: Words, values: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one column of word values per shingle position (zero-padded for short texts) and per-text offsets."""
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        text_lengths = np.repeat(n_words, counts)
        columns = [
            values.take(starts + i, mode="clip") * (i < text_lengths)
            for i in range(self.shingle_words)
        ]
        return columns, lengths_to_offsets(counts)

    def _samples(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return MinHash samples, one row per permutation: each set's minimum, hashed with that permutation's salt."""
        salts = combine(
            np.arange(self.sample_count), np.full(self.sample_count, self.seed)
        )
        values = shingles.astype(np.uint32) | 1
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in salts.astype(np.uint32) | 1
        ]
        return mix_bits(np.array(minima) ^ salts[:, None])

    def _exact_sets(self, payloads: pa.Array) -> list[np.ndarray]:
        """Encode each text's shingles as sorted integer ids, which unlike hashes cannot collide."""
        encoded = payloads.dictionary_encode()
        words = _lowercase_words(Texts.of(encoded.dictionary))
        columns, offsets = self._shingles(words, words.ids + 1)
        shingle_sets = _to_sorted_sets(factorize_rows(*columns), offsets)
        return [shingle_sets[i] for i in encoded.indices.to_numpy()]

    def _is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size, (numerator, denominator) = (
            int(np.count_nonzero(merged[1:] == merged[:-1])),
            self._ratio,
        )
        return denominator * intersection_size >= numerator * (
            len(merged) - intersection_size
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()


def group_near_duplicates(
    docs: DataFrame, measure: OddSketches = OddSketches()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum id in the connected component) and `kept` (true for that id).

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented by its set of
    distinct shingles, or by a single shingle of all its words if it is shorter than the shingle size. Documents
    match if their Jaccard similarity is at or above the threshold.

    Null or blank text has an empty shingle set and never matches. Rows that share an id are represented by their
    minimum text and get the same result. Rows with a null id are kept without comparison, with null `n_shingles`
    and `component_id`. Empty input produces empty output.
    """
    return join_components(
        docs,
        "doc_id",
        run_with_cleanup(docs.sparkSession, partial(_cluster_documents, docs, measure)),
        "n_shingles",
    )


def drop_near_duplicates(
    docs: DataFrame, measure: OddSketches = OddSketches()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with the input schema and minimal shuffling.

    Rows with the same id (including null) and text are deduplicated to the one with the smallest row hash.
    """
    row_id = col("doc_id").cast("long")
    match_col = unique_column_name(docs, "found")
    drop_flag_col = unique_column_name(docs, "goes")

    def compute_drop_flags() -> DataFrame:
        dropped_ids = (
            _cluster_documents(docs, measure)
            .filter("component_id != id")
            .select("id", lit(True).alias("goes"))
        )
        duplicate_ids = find_duplicate_ids(docs.select(row_id.alias("id"))).withColumn(
            "goes", lit(False)
        )
        return (
            dropped_ids.union(duplicate_ids)
            .groupBy("id")
            .agg(F.max("goes"))
            .toDF(match_col, drop_flag_col)
        )

    joined_df = sparse_left_join(
        docs,
        row_id,
        run_with_cleanup(docs.sparkSession, compute_drop_flags),
        match_col,
        row_id == col(match_col),
    )
    unique_id_df, duplicate_id_df = (
        joined_df.filter(condition).drop(match_col, drop_flag_col)
        for condition in (isnull(drop_flag_col), ~col(drop_flag_col))
    )
    return unique_id_df.filter(row_id.isNotNull()).union(
        _deduplicate_documents(duplicate_id_df.union(docs.filter(row_id.isNull())))
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return packed_df.groupBy("doc_id", "text").agg(canonical_row).select("row.*")


def _cluster_documents(docs: DataFrame, measure: OddSketches) -> DataFrame:
    payloads = deduplicate_payloads(
        docs.select(col("doc_id").cast("long").alias("id"), utf8().alias("payload"))
    )
    signatures = materialise(
        map_blocks(
            payloads, "payload", measure.sign, f"{SIGNATURE_SCHEMA}, n_shingles long"
        )
    )
    components = build_similarity_graph(
        signatures, payloads, measure, "id long, partner long"
    ).components()
    duplicates = materialise(
        components.filter("copies > 1 OR component_id != id").select(
            "digest", "component_id"
        )
    )
    return lookup(
        signatures.select("id", "digest", "n_shingles"), duplicates, ["digest"], "left"
    ).drop("digest")


def _lowercase_words(texts: Texts) -> Words:
    return Words.of(
        Texts(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets)
    )


def _to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_groups = map(np.sort, np.split(values, offsets[1:-1]))
    return [group[run_offsets(group)[:-1]] for group in sorted_groups]
