"""Corpus-wide removal of duplicate and near-duplicate lines using a deletion-neighbourhood join.

Exact duplicates are first reduced to their earliest occurrence. Each distinct line then emits its deletion variants
as hashed join keys, from coarse to exact, and advances to the next stage only if another line shares a key. Lines
that share an exact variant are all within the maximum edit distance of each other, so each is verified against the
earliest one instead of enumerating all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    sort_array,
    split,
    struct,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    concat_ranges,
)
from tillhouse.llm.tasks import Columns, annotate, map_blocks, utf8
from tillhouse.llm.texts import Lines, Texts
from tillhouse.llm.variants import Variants, is_within_edits
from tillhouse.llm.versions import VERSION_KEY, attach_version_results, text_versions
from tillhouse.operators.joins import join, lookup
from tillhouse.operators.sizes import guard_broadcast
from tillhouse.sources.scratch import materialise, run_with_cleanup

_LINE_KEY = [*VERSION_KEY, "line_no"]
_LINE_KEY_SCHEMA = "doc_id long, version long, line_no int"

# Number of segments a line is split into for the intermediate keys, between the coarse keys and exact variants.
_MIDDLE_PARTS = 16


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or have at least `min_chars` code points each and are within `max_edits` edits.

    For a line with a near-duplicate, the number of keys grows as its length to the power `max_edits`.
    """

    max_edits: int = 1
    min_chars: int = 10

    def variants(self, lines: Texts) -> Variants:
        return Variants.of(lines, self.max_edits, self.min_chars)


def remove_repeated_lines(
    docs: DataFrame, bound: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Add `n_lines`, `removed_lines` (zero-based line numbers) and `clean_text` (the remaining lines).

    A line is removed if it matches an earlier line in any document, including its own. Lines are split on line
    feeds, may have any length, and are ordered by `doc_id` and line number. Blank lines are always kept.

    Null text is treated as empty. Null ids sort first, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and get the same result. Empty input produces empty output.
    """
    removals = run_with_cleanup(
        docs.sparkSession, partial(_find_lines_to_remove, text_versions(docs), bound)
    )
    annotated_df = attach_version_results(docs, removals, "removed_lines")
    return annotate(
        annotated_df,
        [utf8(), col("removed_lines")],
        _drop_lines,
        "n_lines long, clean_text string",
    )


def _find_lines_to_remove(texts: DataFrame, bound: LineMatchConfig) -> DataFrame:
    schema = f"{_LINE_KEY_SCHEMA}, digest binary, keys array<long>"
    lines = materialise(
        map_blocks(texts, "text", partial(_fingerprint_lines, bound), schema)
    )
    position = struct(*_LINE_KEY)
    aggregations = [
        F.min(position).alias("first"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    ]
    distinct_lines = materialise(lines.groupBy("digest").agg(*aggregations))
    duplicate_digests = materialise(
        distinct_lines.filter("copies > 1").select("digest", "first")
    )
    exact_duplicates = (
        lookup(lines.drop("keys"), duplicate_digests, ["digest"])
        .filter(position != col("first"))
        .select(*_LINE_KEY)
    )
    candidates = _filter_shared_keys(
        distinct_lines.select("first.*", explode("keys").alias("key"))
    )
    removed = exact_duplicates.union(
        _find_near_duplicates(materialise(_fetch_lines(texts, candidates)), bound)
    )
    return removed.groupBy(*VERSION_KEY).agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    shared_keys = df.groupBy("key").count().filter("count > 1").select("key")
    return lookup(df, materialise(shared_keys), ["key"])


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    line_numbers = positions.groupBy(*VERSION_KEY).agg(
        collect_set("line_no").alias("numbers")
    )
    joined_df = join(
        guard_broadcast(texts), line_numbers, VERSION_KEY, "inner", nulls_match=True
    )
    split_df = joined_df.select(
        *VERSION_KEY, "numbers", split(col("text").cast("string"), "\n").alias("lines")
    )
    exploded_df = split_df.select(
        *VERSION_KEY, "lines", explode("numbers").alias("line_no")
    )
    return exploded_df.select(
        *_LINE_KEY, get("lines", "line_no").cast("binary").alias("line")
    ).distinct()


def _find_near_duplicates(lines: DataFrame, bound: LineMatchConfig) -> DataFrame:
    """Return the positions of distinct lines that are within the maximum edit distance of an earlier line."""
    schema = f"place struct<{_LINE_KEY_SCHEMA}>, key long"
    lines = lines.select(struct(*_LINE_KEY).alias("place"), "line")
    intermediate_keys = materialise(
        map_blocks(lines, "line", partial(_middle_keys, bound), schema)
    )
    shared_keys = (
        _filter_shared_keys(intermediate_keys)
        .groupBy("place")
        .agg(collect_set("key").alias("keys"))
    )
    candidates = shared_keys.join(guard_broadcast(lines), "place")
    variants = materialise(
        map_blocks(candidates, "line", partial(_exact_keys, bound), schema)
    )
    position_ranges = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), F.max("place").alias("latest")
    )
    joined_df = lookup(
        variants,
        materialise(position_ranges.filter("earlier < latest").drop("latest")),
        ["key"],
    )
    pairs = (
        joined_df.filter("earlier < place")
        .groupBy("place")
        .agg(F.min("earlier").alias("earlier"))
    )
    later_lines = materialise(pairs.join(guard_broadcast(lines), "place"))
    candidate_pairs = lookup(
        later_lines, lines.toDF("earlier", "earlier_line"), ["earlier"]
    )
    return map_blocks(
        candidate_pairs.select("place.*", "line", "earlier_line"),
        "line",
        partial(_verify_candidates, bound),
        _LINE_KEY_SCHEMA,
    )


def _fingerprint_lines(
    bound: LineMatchConfig, docs: pa.RecordBatch
) -> Iterator[Columns]:
    lines = Lines.of(Texts.of(docs["text"]))
    contents = lines.contents().arrow(pa.string())
    non_blank = np.flatnonzero(
        (lines.ends > lines.starts)
        & ~pc.ascii_is_space(contents).to_numpy(zero_copy_only=False)
    )
    contents, doc_indices = (
        Texts.of(contents.take(non_blank)),
        parent_indices(lines.offsets)[non_blank],
    )
    coarse = bound.variants(contents).opened(bound.max_edits + 1)
    yield {
        **{column: docs[column].take(doc_indices) for column in VERSION_KEY},
        "line_no": concat_ranges(0, np.diff(lines.offsets))[non_blank],
        "digest": [xxh3_128_digest(line) for line in contents],
        "keys": to_list_array(
            coarse.keys(), np.searchsorted(coarse.string, np.arange(len(non_blank) + 1))
        ),
    }


def _middle_keys(bound: LineMatchConfig, lines: pa.RecordBatch) -> Iterator[Columns]:
    intermediate = bound.variants(Texts.of(lines["line"])).opened(_MIDDLE_PARTS)
    yield {
        "place": lines["place"].take(intermediate.string),
        "key": intermediate.keys(),
    }


def _exact_keys(bound: LineMatchConfig, lines: pa.RecordBatch) -> Iterator[Columns]:
    intermediate = bound.variants(Texts.of(lines["line"])).opened(_MIDDLE_PARTS)
    matched = intermediate.take(
        np.isin(intermediate.keys(), lines["keys"].flatten().to_numpy())
    )
    for chunk in iter_chunks(
        lengths_to_offsets(np.prod(matched.high - matched.low + 1, axis=1)), 1 << 18
    ):
        exact = matched.take(chunk).opened()
        yield {"place": lines["place"].take(exact.string), "key": exact.keys()}


def _verify_candidates(
    bound: LineMatchConfig, trials: pa.RecordBatch
) -> Iterator[Columns]:
    pairs = zip(Texts.of(trials["line"]), Texts.of(trials["earlier_line"]))
    yield trials.filter(
        [
            is_within_edits(line.decode(), earlier_line.decode(), bound.max_edits)
            for line, earlier_line in pairs
        ]
    )


def _drop_lines(texts: pa.Array, removed: pa.Array) -> Columns:
    lines = Lines.of(Texts.of(texts))
    keep_mask = np.ones(len(lines.starts), bool)
    keep_mask[
        np.repeat(lines.offsets[:-1], removed.value_lengths())
        + removed.flatten().to_numpy()
    ] = False
    return {
        "n_lines": np.diff(lines.offsets),
        "clean_text": lines.joined(keep_mask).arrow(pa.string()),
    }
