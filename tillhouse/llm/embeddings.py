"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

A random hyperplane separates two vectors with probability angle / pi. Each hash table buckets a vector by the
signs of a few random projections, and vectors that collide in any table become candidate pairs. Candidates are
filtered with a sketch of extra sign bits, verified by exact cosine similarity, and grouped into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall
from pyspark.sql.types import FloatType
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets
from tillhouse.llm.candidates import (
    BYTES_PER_LOAD_UNIT,
    SIGNATURE_SCHEMA,
    SimilarityGraph,
    Pairs,
    build_similarity_graph,
)
from tillhouse.llm.groups import join_components, deduplicate_payloads
from tillhouse.llm.tasks import Columns, map_blocks
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialise, run_with_cleanup

# A pair exactly at the threshold is filtered out only if its sketch distance is this many standard deviations high.
_MARGIN_STDDEVS = 5
_BUCKET_SIZE = 32
_COMPARISON_CHUNK_ELEMENTS = 1 << 19


@dataclass(frozen=True)
class RandomHyperplaneLSH:
    """LSH for cosine similarity, using `band_count` hash tables of `table_bits` hyperplanes each."""

    threshold: float
    table_bits: int
    band_count: int
    sketch_bits: int = 256
    crowd: int = 8 * _BUCKET_SIZE
    seed: int = 0

    meets_by_chance = True

    @classmethod
    def for_corpus(cls, vector_count: int, threshold: float, miss_rate: float) -> Self:
        """Choose enough bits to keep buckets small and enough tables to meet `miss_rate` at the threshold."""
        if not (0 < threshold < 1 and 0 < miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")
        bits = max(8, (vector_count // _BUCKET_SIZE).bit_length())
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            threshold,
            bits,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
        )

    @property
    def band_bytes(self) -> int:
        return np.min_scalar_type(2**self.table_bits - 1).itemsize

    @property
    def max_distance(self) -> int:
        mismatch_prob = math.acos(self.threshold) / math.pi
        return math.ceil(
            self.sketch_bits * mismatch_prob
            + _MARGIN_STDDEVS
            * math.sqrt(self.sketch_bits * mismatch_prob * (1 - mismatch_prob))
        )

    def sign(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Compute vector signatures, yielding one batch per dimensionality."""
        vectors = Vectors(batch["payload"])
        for dimensions in np.unique(vectors.lengths).tolist():
            indices = np.flatnonzero(vectors.lengths == dimensions)
            matrix = vectors.matrix(indices, dimensions)
            planes = _random_hyperplanes(
                self.seed,
                dimensions,
                self.sketch_bits + self.band_count * self.table_bits,
            )
            sketches, tables = np.hsplit(matrix @ planes > 0, [self.sketch_bits])
            buckets = tables.reshape(len(indices), self.band_count, -1) @ (
                1 << np.arange(self.table_bits)
            )
            packed_sketches = np.packbits(sketches).view(np.int64)
            yield {
                "id": batch["id"].take(indices),
                "digest": [xxh3_128_digest(vector) for vector in matrix],
                "bands": [
                    row.tobytes() for row in buckets.astype(f"u{self.band_bytes}")
                ],
                "sketch": to_list_array(
                    packed_sketches,
                    np.arange(len(indices) + 1) * (self.sketch_bits // 64),
                ),
                "load": np.full(
                    len(indices), 1 + 4 * dimensions // BYTES_PER_LOAD_UNIT
                ),
            }

    def is_anchored(self, payloads: pa.Array, anchors: pa.Array) -> np.ndarray:
        """Check whether each vector is within half the threshold angle of its anchor.

        By the triangle inequality, all such vectors that share an anchor also match each other.
        """
        indices = np.arange(len(payloads))
        cosines = Vectors(pa.concat_arrays([payloads, anchors])).cosines(
            indices, indices + len(indices)
        )
        return cosines >= math.cos(math.acos(self.threshold) / 2) + 1e-9

    def confirm(self, batch: pa.RecordBatch, candidates: Iterator[Pairs]) -> Columns:
        """Verify candidate pairs. `n_links` counts each vector's matches in this batch, including their duplicates."""
        vectors = Vectors(batch["payload"])
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for left_indices, right_indices, _ in candidates:
            is_match = vectors.cosines(left_indices, right_indices) >= self.threshold
            left_indices = left_indices[is_match]
            right_indices = right_indices[is_match]
            np.add.at(n_links, left_indices, copies[right_indices])
            np.add.at(n_links, right_indices, copies[left_indices])
            roots = _union_components(roots, left_indices, right_indices)
        ids = batch["id"].to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        matched = np.flatnonzero(n_links)
        return {
            "id": ids[matched],
            "partner": min_ids[roots[matched]],
            "n_links": n_links[matched],
        }


class Vectors:
    """Non-zero float64 vectors, each scaled by a power of two to avoid overflow when squaring."""

    def __init__(self, column: pa.Array):
        self.lengths = column.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        values = column.flatten().to_numpy().astype(np.float64)
        exponents = np.frexp(np.maximum.reduceat(np.abs(values), self._starts))[1]
        self._values = np.ldexp(values, -np.repeat(exponents, self.lengths))
        self._norms = np.sqrt(np.add.reduceat(self._values**2, self._starts))

    def matrix(self, indices: np.ndarray, dimensions: int) -> np.ndarray:
        return sliding_window_view(self._values, dimensions)[self._starts[indices]]

    def cosines(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair, or 0 if the vectors have different dimensions."""
        dot_products = np.zeros(len(left_indices))
        for dimensions in np.unique(self.lengths[left_indices]).tolist():
            pair_indices = np.flatnonzero(
                (self.lengths[left_indices] == dimensions)
                & (self.lengths[right_indices] == dimensions)
            )
            for chunk in np.array_split(
                pair_indices,
                len(pair_indices) * dimensions // _COMPARISON_CHUNK_ELEMENTS + 1,
            ):
                left = self.matrix(left_indices[chunk], dimensions)
                right = self.matrix(right_indices[chunk], dimensions)
                dot_products[chunk] = np.einsum("ij,ij->i", left, right)
        return dot_products / (self._norms[left_indices] * self._norms[right_indices])


def group_similar_vectors(
    df: DataFrame, threshold: float = 0.9, miss_rate: float = 1e-4
) -> DataFrame:
    """Group rows whose embeddings have a double-precision cosine similarity at or above the threshold.

    Requires `vec_id` and `embedding` columns. Adds `n_links` (the number of direct neighbours), `component_id`
    (the minimum id in the connected component) and `kept` (true for the vector with that id). Pairs below the
    threshold never match. At any corpus size, a pair exactly at the threshold is missed with a probability of
    about `miss_rate`, and more similar pairs are missed far less often.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match. Neither do
    vectors with different dimensions. Rows that share an id are represented by their minimum valid vector and get
    the same result. Rows with a null id are kept without comparison, with null `n_links` and `component_id`.
    Empty input produces empty output.
    """
    is_float32 = (
        getattr(df.select("embedding").schema[0].dataType, "elementType", None)
        == FloatType()
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )

    def compute_components() -> DataFrame:
        valid_df = df.filter(is_valid).select(
            col("vec_id").cast("long").alias("id"), vector.alias("payload")
        )
        payloads = deduplicate_payloads(valid_df)
        return find_vector_components(
            payloads, RandomHyperplaneLSH.for_corpus(df.count(), threshold, miss_rate)
        )

    return join_components(
        df, "vec_id", run_with_cleanup(df.sparkSession, compute_components), "n_links"
    )


def find_vector_components(
    payloads: DataFrame, measure: RandomHyperplaneLSH
) -> DataFrame:
    """Return `id`, `component_id` and `n_links` for each valid vector that has at least one match."""
    signatures = materialise(
        map_blocks(payloads, "payload", measure.sign, SIGNATURE_SCHEMA)
    )
    graph = build_similarity_graph(
        signatures, payloads, measure, "id long, partner long, n_links long"
    )
    matched_df = (
        graph.components()
        .join(_count_neighbours(graph), "id")
        .select("digest", "component_id", "n_links")
    )
    return lookup(
        signatures.select("id", "digest"), materialise(matched_df), ["digest"]
    ).drop("digest")


def _count_neighbours(graph: SimilarityGraph) -> DataFrame:
    """Count each vector's neighbours: others with its label (including its duplicates) plus its verified matches."""
    labelled_df = graph.items.join(graph.anchored, "id", "left")
    members = materialise(
        labelled_df.select("id", "copies", coalesce("label", "id").alias("label"))
    )
    label_counts = (
        members.groupBy("label")
        .agg((F.sum("copies") - 1).alias("n_links"))
        .filter("n_links > 0")
    )
    implied_counts = lookup(members, materialise(label_counts), ["label"]).select(
        "id", "n_links"
    )
    return (
        implied_counts.union(graph.confirmed.select("id", "n_links"))
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )


@lru_cache(maxsize=2)
def _random_hyperplanes(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (dimensions, count)
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair (vectorised union-find) and return the root of each row."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
