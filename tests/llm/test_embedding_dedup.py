import math

import numpy as np
import pytest

from indicator_mart.llm import queries
from indicator_mart.llm.embedding_dedup import (
    GraphIndex,
    LowRecallError,
    near_duplicate_vectors,
)
from indicator_mart.llm.vector_graph import NO_NODE, GraphConfig, robust_prune
from tests.comparing import assert_same_rows
from tests.llm.corpus import find_connected_components, table


def make_vectors(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_near_duplicates(rng, group_size):
    """Generate pairs just above and below the cosine threshold, plus a near-duplicate cluster."""
    base = l2_normalise(rng.normal(size=(1000, 64)))
    cluster = make_vectors_at_cosine(rng, base[[-1] * group_size], 0.977)
    above = make_vectors_at_cosine(rng, base[:700], 0.951)
    below = make_vectors_at_cosine(rng, base[700:900], 0.949)
    return rng.permutation(np.vstack([base, above, below, cluster]))


def brute_force_adjacency(vectors):
    return (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_recall_is_high_at_threshold_with_cluster_spanning_shards(unbroadcast):
    vectors = make_near_duplicates(np.random.default_rng(1), group_size=1000)
    vectors_df = make_vectors(unbroadcast, enumerate(vectors.tolist()))
    result_pdf = (
        near_duplicate_vectors(vectors_df, GraphIndex(shard_rows=400))
        .orderBy("vec_id")
        .toPandas()
    )

    adjacency = brute_force_adjacency(vectors)
    expected = adjacency.sum(axis=1)
    components = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    assert (result_pdf.n_links <= expected).all()
    assert all(
        component_id in members
        for component_id, members in zip(result_pdf.component_id, components)
    )
    assert result_pdf.n_links.sum() >= 0.99 * expected.sum()
    assert result_pdf.n_links[expected == 1].mean() >= 0.9
    audit_mask = (result_pdf.vec_id % 50 == 0) & (expected > 0)
    assert result_pdf.recall[0] == pytest.approx(
        (result_pdf.n_links / expected)[audit_mask].mean(), abs=1e-6
    )


def test_low_recall_widens_search_then_raises(spark):
    vectors = make_near_duplicates(np.random.default_rng(2), group_size=0)
    vectors_df = make_vectors(
        spark, [(50 * i, vector) for i, vector in enumerate(vectors.tolist())]
    )
    low_overlap_index = GraphIndex(overlap=1, shard_rows=100, least_recall=0.95)
    result_pdf = near_duplicate_vectors(vectors_df, low_overlap_index).toPandas()
    assert result_pdf.n_links.sum() >= 0.95 * brute_force_adjacency(vectors).sum()
    with pytest.raises(LowRecallError):
        pair_df = make_vectors(spark, [(0, [1.0, 0.0]), (1, [1.0, 0.1])])
        near_duplicate_vectors(pair_df, GraphIndex(least_recall=1.1))


def test_links_duplicates_but_not_invalid_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    isolated = list(enumerate([*invalid, *invalid, [-1.0, 0.0]], start=100))
    linked = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    transitive = [(9, [1.0, 0.4])]
    result_df = near_duplicate_vectors(
        make_vectors(spark, isolated + linked + transitive)
    ).drop("recall")
    expected = [(5, 3, 3, False)] * 2 + [
        (3, 4, 3, True),
        (None, 3, 3, False),
        (9, 1, 3, False),
    ]
    assert_same_rows(
        result_df, expected + [(vec_id, 0, vec_id, True) for vec_id, _ in isolated]
    )


def test_vectors_link_only_within_same_dimension(spark):
    rows_2d = [(1, [1.0, 1.0]), (2, [1.0, 1.1]), (3, [-1.0, 0.0]), (4, [0.0, -1.0])]
    rows_3d = [(5, [1.0, 1.0, 0.0]), (6, [1.0, 1.0, 0.1])]
    duplicates = [(7, [1.0] * 4), (8, [1.0] * 4)]
    result_df = near_duplicate_vectors(
        make_vectors(spark, [*rows_2d, *rows_3d, *duplicates, (9, [1.0])])
    )
    pairs = [
        (min_id + offset, 1, min_id, not offset)
        for min_id in (1, 5, 7)
        for offset in (0, 1)
    ]
    assert_same_rows(
        result_df.drop("recall"),
        pairs + [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 9)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = near_duplicate_vectors(make_vectors(spark, rows))
    assert_same_rows(result_df, [(1, 0, 1, True, None)] * len(rows))


def test_robust_prune_skips_occluded_neighbour():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1]]), GraphConfig(degree=3)
    )
    assert neighbours.tolist() == [[1, 3, NO_NODE]]


def test_query_matches_brute_force(spark, medium_dir):
    input_pdf = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").toPandas()
    )
    result_pdf = (
        queries.near_duplicate_embeddings(spark, medium_dir)
        .orderBy("vec_id")
        .toPandas()
    )
    assert list(result_pdf.n_links) == list(
        brute_force_adjacency(l2_normalise(np.vstack(input_pdf.embedding))).sum(axis=1)
    )
