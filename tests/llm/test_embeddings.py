import math

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, add_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tillhouse.llm import candidates
from tillhouse.llm.embeddings import RandomHyperplaneLSH, group_similar_vectors

SCHEMA = "vec_id long, embedding array<double>"


def generate_embeddings() -> np.ndarray:
    """Generate unrelated vectors, a dense cluster inside a sparse one, duplicates, a chain and pairs on both sides of the threshold."""
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=24)
    chain_angles = np.arange(12)[:, None] * 0.4
    planes = [np.linalg.qr(rng.normal(size=(24, 2)))[0].T for _ in range(41)]
    pair_angles = np.arccos([0.9001, 0.8999] * 20)
    vector_groups = [
        rng.normal(size=(150, 24)),
        centroid + 0.04 * rng.normal(size=(400, 24)),
        centroid + 0.33 * rng.normal(size=(120, 24)),
        np.tile(centroid + 0.3 * rng.normal(size=24), (30, 1)),
        np.cos(chain_angles) * planes[40][0] + np.sin(chain_angles) * planes[40][1],
        *(
            [x, 3 * (np.cos(angle) * x + np.sin(angle) * y)]
            for (x, y), angle in zip(planes, pair_angles)
        ),
    ]
    return rng.permutation(np.concatenate(vector_groups)).astype(np.float32)


def test_link_counts_and_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_LOAD", 40)
    vectors = generate_embeddings().astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    expected = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    # Tens of thousands of pairs are just above the threshold, so finding them all requires a very low miss rate.
    actual = collect_by_id(group_similar_vectors(df, miss_rate=1e-7), "vec_id")
    assert {n: row[2:] for n, row in actual.items()} == {
        n: (adjacency[n].sum(), root, n == root) for n, root in expected.items()
    }


def test_random_bucket_collisions_do_not_carry_earlier_bands(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(600, 128))
    ids_with_bands = set()
    original_map_groups = candidates.map_groups
    vectors[1] = vectors[0] + 0.3 * vectors[1]

    def map_groups_spy(bucketed_df, *args):
        ids_with_bands.update(
            row.id
            for row in bucketed_df.filter("length(earlier_bands) > 0")
            .select("id")
            .collect()
        )
        return original_map_groups(bucketed_df, *args)

    monkeypatch.setattr(candidates, "map_groups", map_groups_spy)
    result_df = group_similar_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    assert (
        set(collect_by_id(result_df.filter("n_links > 0"), "vec_id"))
        == ids_with_bands
        == {0, 1}
    )


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (22, None),
    ]
    other_rows = [
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (25, [1.0] * 5000),
        (26, [1.1] * 5000),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *similar_rows, *other_rows], SCHEMA
    )
    actual = (
        group_similar_vectors(
            add_conflicting_columns(df, "id", "label", "found", "n_links")
        )
        .orderBy("vec_id")
        .collect()
    )
    assert [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in actual
    ] == [
        (None, None, None, True),
        *[(n, 0, n, True) for n in range(12)],
        (20, 2, 20, True),
        *[(n, 2, 20, False) for n in (21, 22, 22, 22)],
        *[(23, 0, 23, True), (24, 0, 24, True), (25, 1, 25, True), (26, 1, 25, False)],
    ]
    assert {(row.id, row.label, row.found) for row in actual} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("count", [0, 10**4, 10**7, 10**9])
def test_bucket_size_and_miss_rate_stay_bounded_as_corpus_grows(count):
    lsh = RandomHyperplaneLSH.for_corpus(count, 0.9, 1e-4)
    assert count / 2**lsh.table_bits <= 32
    assert (
        1 - (1 - math.acos(0.9) / math.pi) ** lsh.table_bits
    ) ** lsh.band_count <= 1e-4
