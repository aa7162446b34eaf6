"""Exact substring deduplication with a suffix array (Lee et al., "Deduplicating Training Data", 2022).

Only suffixes that may share their first `length` bytes (their window) need to be sorted together, so the suffix
array is built in independent partitions. Suffixes are partitioned by anchor: the window's minimizer, or shorter
substring with the smallest hash, which is the same for equal windows. Consecutive suffixes usually share an anchor
and are grouped into a segment, so the shuffle has one row per roughly 75 bytes instead of one per byte.

Partitions whose anchor occurs only once have nothing to compare and are skipped. For the rest, the bytes of each
distinct segment are fetched, suffixes are sorted with the difference-cover algorithm, and adjacent ones are compared.

A partition too large for one task is sorted in slices, which finds every window repeated within a slice. Each
slice then emits its distinct windows once, and the remaining windows are matched against those of other slices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    every,
    get,
    inline,
    isnotnull,
    isnull,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from tillhouse.llm.arrays import iter_chunks, run_offsets
from tillhouse.llm.hashing import RollingHash, hash_strings
from tillhouse.llm.suffix_array import compare_windows
from tillhouse.llm.tasks import Columns, annotate, map_blocks, map_groups, utf8
from tillhouse.llm.texts import Texts
from tillhouse.llm.versions import VERSION_KEY, attach_version_results, text_versions
from tillhouse.operators.joins import join, lookup
from tillhouse.operators.sizes import guard_broadcast
from tillhouse.sources.scratch import materialise, run_with_cleanup

MIN_LENGTH = 200
MAX_PART_BYTES = 1 << 20

_SEGMENT_KEY = ["anchor", "digest"]
_WINDOW_KEY = ["window_hash", "window_digest"]
_SEGMENT_SCHEMA = "doc_id long, version long, start int, size int, anchor long, digest long, recurs boolean"
_SEGMENT_TEXT_SCHEMA = (
    "anchor long, digest long, size int, is_copied boolean, text binary"
)
_SEGMENT_SPAN_SCHEMA = "anchor long, digest long, low int, high int"
_SLICE_SPAN_SCHEMA = (
    f"{_SEGMENT_SPAN_SCHEMA}, is_repeated boolean, window_hash long, window_digest long"
)

# Hash windows and sort small partitions in batches that fit in the CPU cache.
_POSITION_BITS = 17
_SORT_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class _PartitionConfig:
    length: int
    anchor_length: int
    max_part_bytes: int


def remove_repeated_passages(
    docs: DataFrame, length: int = MIN_LENGTH, max_part_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the input.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Adds `repeated_spans` (maximal removed ranges [`start`, `end`) in UTF-8 bytes), `n_bytes`,
    `n_removed`, `kept_bytes` and `clean_text` (the kept bytes, minus any characters split by a span boundary).

    Null text is treated as empty, and texts are never truncated. Ids are ignored: rows with null ids are processed
    normally, and duplicate rows count as repeats of each other. Empty input returns no rows. `max_part_bytes`
    limits how much a task sorts at once and does not affect the result; sorting uses about 150x that in memory.
    """
    if not 0 < length < 1 << _POSITION_BITS - 1:
        raise ValueError(
            f"the length must be positive and below {1 << _POSITION_BITS - 1}"
        )
    config = _PartitionConfig(length, max(length // 4, 1), max_part_bytes)
    docs_with_spans = attach_version_results(
        docs, _repeated_spans(text_versions(docs), config), "repeated_spans"
    )
    schema = "n_bytes long, n_removed long, kept_bytes binary, clean_text string"
    return annotate(
        docs_with_spans, [utf8(), col("repeated_spans")], _remove_spans, schema
    )


def _repeated_spans(texts: DataFrame, dealing: _PartitionConfig) -> DataFrame:
    def compute_spans() -> DataFrame:
        segments = run_with_cleanup(
            texts.sparkSession, partial(_segments_with_shared_anchor, texts, dealing)
        )
        segment_spans = materialise(
            _spans_in_segments(
                materialise(_distinct_segments(texts, segments)), dealing
            )
        )
        spans = lookup(segments.drop("size"), segment_spans, _SEGMENT_KEY)
        return _merge_spans(
            spans.selectExpr(*VERSION_KEY, "start + low AS low", "start + high AS high")
        )

    return run_with_cleanup(texts.sparkSession, compute_spans)


def _segments_with_shared_anchor(
    texts: DataFrame, dealing: _PartitionConfig
) -> DataFrame:
    segments = materialise(
        map_blocks(
            texts, "text", partial(_split_into_segments, dealing), _SEGMENT_SCHEMA
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(col("recurs").cast("int") + 1).alias("uses")
    )
    return lookup(
        segments.drop("recurs"),
        materialise(anchor_counts.filter("uses > 1").select("anchor")),
        ["anchor"],
    )


def _distinct_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Deduplicate segments and extract the bytes of each from its first occurrence."""
    first_occurrence = F.min(struct(*VERSION_KEY, "start", "size")).alias("first")
    distinct = segments.groupBy(*_SEGMENT_KEY).agg(
        first_occurrence, (F.count("*") > 1).alias("is_copied")
    )
    ranges = collect_list(struct("start", "size", *_SEGMENT_KEY, "is_copied"))
    text_ranges = (
        distinct.select("first.*", *_SEGMENT_KEY, "is_copied")
        .groupBy(*VERSION_KEY)
        .agg(sort_array(ranges).alias("cuts"))
    )
    source_texts = join(
        guard_broadcast(texts), text_ranges, VERSION_KEY, "inner", nulls_match=True
    )
    return map_blocks(
        source_texts, "text", _extract_segment_bytes, _SEGMENT_TEXT_SCHEMA
    )


def _spans_in_segments(segments: DataFrame, dealing: _PartitionConfig) -> DataFrame:
    def find_repeats(parts: DataFrame) -> DataFrame:
        return map_groups(
            parts.drop("size"),
            ["anchor"],
            partial(_find_partition_repeats, dealing.length),
            _SEGMENT_SPAN_SCHEMA,
        )

    sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    # Slices are assigned by hash and vary in size, so target half of the per-task limit.
    n_slices = ceil(col("size") / max(dealing.max_part_bytes // 2, 1)).alias("slices")
    skewed_anchors = materialise(
        sizes.filter(col("size") > dealing.max_part_bytes).select("anchor", n_slices)
    )
    if skewed_anchors.isEmpty():
        return find_repeats(segments)
    skewed_segments = lookup(segments, skewed_anchors, ["anchor"]).distinct()
    sliced = skewed_segments.withColumn("slice", pmod("digest", "slices")).drop(
        "size", "slices"
    )
    return find_repeats(lookup(segments, skewed_anchors, ["anchor"], "anti")).union(
        _spans_in_slices(sliced, dealing.length)
    )


def _spans_in_slices(segments: DataFrame, length: int) -> DataFrame:
    """Return the spans repeated within each slice, merged with the windows that also occur in another slice."""
    spans = materialise(
        map_groups(
            segments,
            ["anchor", "slice"],
            partial(_find_slice_repeats, length),
            _SLICE_SPAN_SCHEMA,
        )
    )
    intra_slice = spans.filter(isnull("window_hash"))
    windows = spans.filter(isnotnull("window_hash"))
    window_counts = windows.groupBy(*_WINDOW_KEY).agg(
        F.count("*").alias("slices"), every("is_repeated").alias("is_settled")
    )
    shared_windows = materialise(
        window_counts.filter("slices > 1 AND NOT is_settled").select(*_WINDOW_KEY)
    )
    cross_slice = lookup(windows.filter("NOT is_repeated"), shared_windows, _WINDOW_KEY)
    merged = _merge_spans(
        intra_slice.unionByName(cross_slice).withColumnsRenamed(
            dict(zip(_SEGMENT_KEY, VERSION_KEY))
        )
    )
    return merged.select(*VERSION_KEY, inline("repeated_spans"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per text. Spans never nest, so their bounds can be sorted independently."""
    bounds = spans.groupBy(*VERSION_KEY).agg(
        *[
            sort_array(collect_set(bound)).alias(f"{bound}s")
            for bound in ("low", "high")
        ]
    )
    starts = F.filter(
        "lows", lambda low, index: ~(low <= get("highs", index - 1)).eqNullSafe(True)
    )
    ends = F.filter(
        "highs", lambda high, index: ~(high >= get("lows", index + 1)).eqNullSafe(True)
    )
    merged = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return bounds.select(*VERSION_KEY, merged.alias("repeated_spans"))


def _split_into_segments(
    dealing: _PartitionConfig, docs: pa.RecordBatch
) -> Iterator[Columns]:
    texts = Texts.of(docs["text"])
    length = dealing.length
    step = 1 << _POSITION_BITS - 1
    doc_boundaries = np.concatenate([texts.offsets, texts.offsets - length + 1])
    for base in range(0, len(texts.data) - length + 1, step):
        data = texts.data[base : base + step + length - 1]
        hashes = RollingHash(data).windows(dealing.anchor_length)
        anchor_positions = _leftmost_minima(hashes, length - dealing.anchor_length + 1)
        anchors = hashes[anchor_positions]
        is_boundary = np.ones(len(anchor_positions) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[np.clip(doc_boundaries - base, 0, len(anchor_positions))] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_indices = (
            np.searchsorted(texts.offsets, base + boundaries[:-1], "right") - 1
        )
        valid = np.flatnonzero(
            base + boundaries[:-1] + length <= texts.offsets[doc_indices + 1]
        )
        first_windows, last_windows, doc_indices, content = (
            boundaries[valid],
            boundaries[valid + 1] - 1,
            doc_indices[valid],
            data.tobytes(),
        )
        digests = hash_strings(
            content[first : last + length]
            for first, last in zip(first_windows.tolist(), last_windows.tolist())
        )
        yield {
            **{column: docs[column].take(doc_indices) for column in VERSION_KEY},
            "start": base + first_windows - texts.offsets[doc_indices],
            "size": last_windows - first_windows + length,
            "anchor": anchors[first_windows].view(np.int64),
            "digest": digests.view(np.int64),
            "recurs": anchor_positions[first_windows] != anchor_positions[last_windows],
        }


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes, comparing leading bits only."""
    position_mask = (1 << _POSITION_BITS) - 1
    minima = hashes.view(np.int64) & ~position_mask | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & position_mask


def _extract_segment_bytes(docs: pa.RecordBatch) -> Iterator[Columns]:
    texts = Texts.of(docs["text"])
    ranges = pa.RecordBatch.from_struct_array(docs["cuts"].flatten())
    starts = (
        np.repeat(texts.offsets[:-1], docs["cuts"].value_lengths())
        + ranges["start"].to_numpy()
    )
    content = texts.data.tobytes()
    segment_bytes = [
        content[start : start + size]
        for start, size in zip(starts.tolist(), ranges["size"].to_numpy().tolist())
    ]
    yield ranges.append_column("text", pa.array(segment_bytes, pa.binary()))


def _find_partition_repeats(
    length: int, segments: pa.RecordBatch, parts: np.ndarray
) -> Iterator[Columns]:
    for batch, texts, is_repeated, _ in _compare_windows_by_group(
        length, segments, parts
    ):
        yield _windows_to_spans(length, batch, texts, np.flatnonzero(is_repeated))


def _find_slice_repeats(
    length: int, segments: pa.RecordBatch, slices: np.ndarray
) -> Iterator[Columns]:
    """Yield each slice's repeated spans with null hashes, plus one hashed span per distinct window."""
    for batch, texts, is_repeated, is_distinct in _compare_windows_by_group(
        length, segments, slices
    ):
        spans = _windows_to_spans(length, batch, texts, np.flatnonzero(is_repeated))
        count = len(spans["low"])
        yield {
            **spans,
            "is_repeated": np.ones(count, bool),
            **dict.fromkeys(_WINDOW_KEY, pa.nulls(count, pa.int64())),
        }
        starts, content = np.flatnonzero(is_distinct), texts.data.tobytes()
        yield {
            **_to_segment_spans(batch, texts, starts, starts + length),
            "is_repeated": is_repeated[starts],
            "window_hash": RollingHash(texts.data)
            .between(starts, starts + length)
            .view(np.int64),
            "window_digest": hash_strings(
                content[start : start + length] for start in starts.tolist()
            ).view(np.int64),
        }


def _compare_windows_by_group(
    length: int, segments: pa.RecordBatch, group_offsets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, Texts, np.ndarray, np.ndarray]]:
    """Yield batches of whole groups, each with its texts and the two masks from `compare_windows`."""
    for chunk in iter_chunks(
        Texts.of(segments["text"]).offsets[group_offsets], _SORT_BATCH_BYTES
    ):
        batch = segments[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        texts = Texts.of(batch["text"])
        yield batch, texts, *compare_windows(
            texts, batch["is_copied"].to_numpy(zero_copy_only=False), length
        )


def _windows_to_spans(
    length: int, segments: pa.RecordBatch, texts: Texts, starts: np.ndarray
) -> Columns:
    """Merge each run of consecutive windows within a segment into one span."""
    runs = run_offsets(
        np.searchsorted(texts.offsets, starts, "right"), starts - np.arange(len(starts))
    )
    return _to_segment_spans(
        segments, texts, starts[runs[:-1]], starts[runs[1:] - 1] + length
    )


def _to_segment_spans(
    segments: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert byte ranges in the concatenated segments to spans relative to the containing segment."""
    segment_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    return {
        **{column: segments[column].take(segment_indices) for column in _SEGMENT_KEY},
        "low": starts - texts.offsets[segment_indices],
        "high": ends - texts.offsets[segment_indices],
    }


def _remove_spans(column: pa.Array, spans: pa.Array) -> Columns:
    texts = Texts.of(column)
    kept_bytes = []
    clean_texts = []
    for text, text_spans in zip(texts, spans.to_pylist()):
        boundaries = [
            0,
            *(span[bound] for span in text_spans for bound in ("start", "end")),
            len(text),
        ]
        fragments = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_bytes.append(b"".join(fragments))
        clean_texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments).encode()
            if text_spans
            else text
        )
    n_removed = texts.lengths - np.fromiter(map(len, kept_bytes), np.int64)
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "kept_bytes": kept_bytes,
        "clean_text": clean_texts,
    }
