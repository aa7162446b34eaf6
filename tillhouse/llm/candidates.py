"""Build a similarity graph with banded locality-sensitive hashing (LSH), without materialising candidate pairs.

Items with the same value in a band share a bucket. A pair is a candidate in its first shared bucket if its bit
sketches are close in Hamming distance. Pairs exist only within a task, which first prefilters a bucket using only
the sketches. Only items that have a candidate are shuffled again, with the payloads needed for exact verification.

To identify a pair's first shared bucket, each row includes the item's earlier bands, at a cost quadratic in the
band count. When most collisions are random, an extra prefilter without the bands reduces the row count first.

Three optimisations handle skew from large groups without losing connectivity:

* Exact duplicates are collapsed into one item.
* Members of a hot (oversized) bucket are compared with a single anchor. Matches take its id as their label, and
  items with the same label are never compared, so a tight cluster of n near-duplicates costs n comparisons.
* The rest of a hot bucket is split into blocks, and each pair of blocks is processed as a separate tile.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    concat_ranges,
    segment_sums,
)
from tillhouse.llm.tasks import Columns, map_blocks, map_groups
from tillhouse.llm.texts import Texts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import guard_broadcast
from tillhouse.sources.scratch import materialise

# An item's load is 1, plus 1 per BYTES_PER_LOAD_UNIT of payload. BLOCK_LOAD is the target load per block.
BYTES_PER_LOAD_UNIT = 2048
BLOCK_LOAD = 512

SIGNATURE_SCHEMA = "id long, digest binary, bands binary, sketch array<long>, load long"

# A batch of candidate pairs: left row indices, right row indices and Hamming distances between their sketches.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_TILE_KEY_COLUMNS = ["bucket", "first_block", "second_block"]
_TILE_ASSIGNMENT_SCHEMA = """
    bucket long, first_block long, second_block long, block long, id long, label long, copies long, band int,
    sketch array<long>, earlier_bands binary
"""


class SimilarityMeasure(Protocol):
    """Interface for a similarity measure: its signature layout and exact verification methods."""

    band_count: int
    band_bytes: int
    sketch_bits: int
    max_distance: int
    crowd: int
    meets_by_chance: bool

    def is_anchored(self, payloads: pa.Array, anchors: pa.Array) -> np.ndarray:
        """Return whether each payload is similar enough to its anchor to skip comparisons within that group."""

    def confirm(self, seats: pa.RecordBatch, candidates: Iterator[Pairs]) -> Columns:
        """Return (`id`, `partner`) edges that connect all candidate pairs that pass exact verification."""


@dataclass(frozen=True)
class SimilarityGraph:
    """Deduplicated `items` keyed by minimum id, the `label` of each anchored item, and the other verified edges."""

    items: DataFrame
    anchored: DataFrame
    confirmed: DataFrame

    def components(self) -> DataFrame:
        """Return each item's `id`, `digest`, `copies` and `component_id` (its connected component's minimum id)."""
        edges = self.anchored.select("id", "label").union(
            self.confirmed.select("id", "partner")
        )
        joined = self.items.join(
            connected_components(edges).toDF("id", "root"), "id", "left"
        )
        return joined.select(
            "id", "digest", "copies", coalesce("root", "id").alias("component_id")
        )


def build_similarity_graph(
    signatures: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
    edge_schema: str,
) -> SimilarityGraph:
    """Build the graph from materialised SIGNATURE_SCHEMA rows. `payloads` has an `id` and a `payload` for each."""
    signature_aggs = [first(column).alias(column) for column in ("bands", "sketch")]
    dedup_aggs = [
        F.min("id").alias("id"),
        count("*").alias("copies"),
        F.max("load").alias("load"),
    ]
    items = materialise(signatures.groupBy("digest").agg(*dedup_aggs, *signature_aggs))
    colliding_items = guard_broadcast(items.drop("digest")).join(
        _find_band_collisions(items, measure), "id"
    )
    members = materialise(_with_payloads(colliding_items, payloads))
    anchored = materialise(_match_to_anchors(members, measure))
    bucket_rows = (
        _with_labels(members, anchored)
        .select("*", inline("shared"))
        .select("*", _bucket_hash(measure))
    )
    block_plans = materialise(_plan_bucket_blocks(bucket_rows.filter("is_crowded")))
    if measure.meets_by_chance:
        all_assignments = _assign_tiles(
            _explode_bands(_with_labels(items, anchored), measure), block_plans
        )
        prefiltered = _prefilter_assignments(
            all_assignments.withColumn("bands", lit(b"")), measure
        )
        assignments = prefiltered.join(
            guard_broadcast(items.select("id", "bands")), "id"
        )
        payload_source = payloads
    else:
        assignments = _assign_tiles(bucket_rows, block_plans)
        payload_source = members
    candidates = _with_payloads(
        _prefilter_assignments(assignments, measure), payload_source
    )
    return SimilarityGraph(
        items,
        anchored,
        materialise(
            map_groups(
                candidates,
                _TILE_KEY_COLUMNS,
                partial(_verify_candidates, measure),
                edge_schema,
            )
        ),
    )


def _with_payloads(rows: DataFrame, payload_source: DataFrame) -> DataFrame:
    return rows.join(guard_broadcast(payload_source.select("id", "payload")), "id")


def _with_labels(items: DataFrame, anchored: DataFrame) -> DataFrame:
    return items.join(anchored, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )


def _bucket_hash(measure: SimilarityMeasure) -> Column:
    width = measure.band_bytes
    return xxhash64("band", substring("bands", col("band") * width + 1, width)).alias(
        "bucket"
    )


def _explode_bands(items: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    exploded = items.withColumn(
        "band", explode(sequence(lit(0), lit(measure.band_count - 1)))
    )
    return exploded.select("*", _bucket_hash(measure))


def _find_band_collisions(items: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """For each item that shares a bucket, return its colliding bands and the minimum id of each of its hot buckets.

    If the measure is prone to random collisions, every item shares a bucket, so only hot buckets are considered.
    """
    bucket_rows = _explode_bands(items, measure).select("id", "band", "load", "bucket")
    is_hot = (count("*") > measure.crowd) | (F.sum("load") > BLOCK_LOAD)
    buckets = bucket_rows.groupBy("bucket").agg(
        count("*").alias("size"), when(is_hot, F.min("id")).alias("leader")
    )
    is_eligible = isnotnull("leader") | lit(not measure.meets_by_chance)
    eligible_buckets = materialise(
        buckets.filter((col("size") > 1) & is_eligible).drop("size")
    )
    collisions = lookup(bucket_rows.drop("load"), eligible_buckets, ["bucket"])
    return collisions.groupBy("id").agg(
        collect_set(struct("band", isnotnull("leader").alias("is_crowded"))).alias(
            "shared"
        ),
        collect_set("leader").alias("leaders"),
    )


def _match_to_anchors(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Verify each member against its lowest-id candidate anchor within the sketch distance threshold."""
    anchor_rows = members.filter(array_contains("leaders", col("id"))).select(
        "id", "sketch", "payload"
    )
    anchors = materialise(anchor_rows.toDF("label", "anchor_sketch", "anchor"))
    candidates = members.select(
        "id", "sketch", explode("leaders").alias("label")
    ).filter("label != id")
    xor_words = [
        col("sketch")[i].bitwiseXOR(col("anchor_sketch")[i])
        for i in range(measure.sketch_bits // 64)
    ]
    within_threshold = (
        reduce(operator.add, map(bit_count, xor_words)) <= measure.max_distance
    )
    prefiltered = lookup(candidates, anchors.drop("anchor"), ["label"]).filter(
        within_threshold
    )
    selected = _with_payloads(
        prefiltered.groupBy("id").agg(F.min("label").alias("label")), members
    )

    def filter_anchored(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield batch.filter(measure.is_anchored(batch["payload"], batch["anchor"]))

    anchor_pairs = lookup(
        materialise(selected), anchors.drop("anchor_sketch"), ["label"]
    )
    return map_blocks(anchor_pairs, "payload", filter_anchored, "id long, label long")


def _plan_bucket_blocks(hot_bucket_rows: DataFrame) -> DataFrame:
    """Return each hot bucket's highest-load label, with the block counts for that label and for the rest."""
    label_loads = hot_bucket_rows.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    return label_loads.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("main_label"),
        ceil(F.max("load") / BLOCK_LOAD).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD).alias("other_blocks"),
    )


def _assign_tiles(places: DataFrame, block_plans: DataFrame) -> DataFrame:
    """Replicate each (item, bucket) row to its tiles. Main-label blocks come last and are never paired together."""
    places = places.select("bucket", "id", "label", "copies", "band", "sketch", "bands")
    main_blocks = coalesce("main_blocks", lit(0))
    other_blocks = coalesce("other_blocks", lit(1))
    is_main = col("label") == col("main_label")
    id_hash = xxhash64("id")
    block = when(is_main, other_blocks + pmod(id_hash, main_blocks)).otherwise(
        pmod(id_hash, other_blocks)
    )
    paired_block = explode(
        sequence(lit(0), other_blocks + when(is_main, 0).otherwise(main_blocks) - 1)
    )
    with_plans = lookup(places, block_plans, ["bucket"], "left").filter(
        other_blocks > 0
    )
    return with_plans.select(
        "*", block.alias("block"), paired_block.alias("met")
    ).select(
        *places.columns,
        "block",
        least("block", "met").alias("first_block"),
        greatest("block", "met").alias("second_block"),
    )


def _prefilter_assignments(seats: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Keep the tile assignments that have a candidate pair in their tile, and materialise the result."""
    earlier_bands = substring("bands", 1, col("band") * measure.band_bytes).alias(
        "earlier_bands"
    )
    projected = seats.select(
        *_TILE_KEY_COLUMNS,
        "block",
        "id",
        "label",
        "copies",
        "band",
        "sketch",
        earlier_bands,
    )
    return guard_broadcast(
        materialise(
            map_groups(
                projected,
                _TILE_KEY_COLUMNS,
                partial(_prefilter_batch, measure),
                _TILE_ASSIGNMENT_SCHEMA,
            )
        )
    )


def _prefilter_batch(
    measure: SimilarityMeasure, seats: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    has_candidate = np.zeros(len(seats), bool)
    for left, right, _ in _iter_candidate_pairs(measure, seats, tiles):
        has_candidate[left] = has_candidate[right] = True
    yield seats.filter(has_candidate)


def _verify_candidates(
    measure: SimilarityMeasure, seats: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    yield measure.confirm(seats, _iter_candidate_pairs(measure, seats, tiles))


def _iter_candidate_pairs(
    measure: SimilarityMeasure, seats: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Pairs]:
    labels = seats["label"].to_numpy()
    sketches = (
        seats["sketch"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(seats), -1)
        .T.copy()
    )
    earlier_bands = Texts.of(seats["earlier_bands"])
    is_earlier = (
        np.arange(0, earlier_bands.lengths.max(), measure.band_bytes)
        < earlier_bands.lengths[:, None]
    )
    bands = np.zeros(is_earlier.shape, f"u{measure.band_bytes}")
    bands[is_earlier] = earlier_bands.data.view(bands.dtype)
    for left, right in _iter_tile_pairs(seats, tiles):
        distances = np.zeros(len(left), np.uint16)
        for word in sketches:
            distances += np.bitwise_count(word[left] ^ word[right])
        candidate_indices = np.flatnonzero(
            (distances <= measure.max_distance) & (labels[left] != labels[right])
        )
        left = left[candidate_indices]
        right = right[candidate_indices]
        is_first_collision = ~((bands[left] == bands[right]) & is_earlier[left]).any(
            axis=1
        )
        yield left[is_first_collision], right[is_first_collision], distances[
            candidate_indices
        ][is_first_collision]


def _iter_tile_pairs(
    seats: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of row index pairs: all pairs in a one-block tile, cross-block pairs in a two-block tile."""
    first_block, second_block, row_block = (
        seats[column].to_numpy() for column in ("first_block", "second_block", "block")
    )
    tile_indices = parent_indices(tiles)
    order = np.lexsort([row_block, tile_indices])
    starts = np.where(
        first_block == second_block,
        np.arange(len(seats)) + 1,
        (tiles[:-1] + segment_sums(row_block == first_block, tiles))[tile_indices],
    )
    counts = (tiles[tile_indices + 1] - starts) * (row_block == first_block)[order]
    for chunk in iter_chunks(lengths_to_offsets(counts), 1 << 16):
        yield np.repeat(order[chunk], counts[chunk]), order[
            concat_ranges(starts[chunk], counts[chunk])
        ]
