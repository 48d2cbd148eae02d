import math

import numpy as np
import pytest

from closebell.llm import queries
from closebell.llm.embedding_dedup import (
    MIN_COSINE,
    MISS_RATE,
    SignHashing,
    group_similar_embeddings,
    compute_sketches,
    normalize_rows,
)
from tests.llm.samples import brute_force_components, table
from tests.support import collect_sorted_rows, sort_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_unit_vector(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees)), 0.0]


@pytest.mark.parametrize("vectors", [100, 10**6, 10**9])
def test_lsh_recall_at_threshold_holds_for_any_dataset_size(vectors):
    rng = np.random.default_rng(1)
    first, noise = (normalize_rows(rng.standard_normal((4000, 32))) for _ in range(2))
    orthogonal = normalize_rows(
        noise - first * (first * noise).sum(axis=1, keepdims=True)
    )
    second = MIN_COSINE * first + math.sqrt(1 - MIN_COSINE**2) * orthogonal
    hashing = SignHashing.sized_for(vectors, MIN_COSINE, MISS_RATE)
    differing_bits = compute_sketches(first) ^ compute_sketches(second)
    shares_bucket = (
        ((differing_bits[:, None] & hashing.masks) == 0).all(axis=2).any(axis=1)
    )
    assert (
        shares_bucket & (np.bitwise_count(differing_bits).sum(axis=1) <= hashing.radius)
    ).mean() > 0.996


def test_counts_and_groups_match_brute_force_with_skewed_buckets(spark, as_if_large):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((30, 16))[
        np.minimum(rng.integers(45, size=400), 29)
    ]
    vectors = (centroids + 0.25 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    vectors[300:] = vectors[rng.integers(5, size=100)]
    labels = rng.integers(2, size=400)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= MIN_COSINE) & (
        labels[:, None] == labels
    )
    roots = brute_force_components(range(400), lambda *pair: adjacency[pair])
    expected = [
        (row, int(adjacency[row].sum()) - 1, roots[row], roots[row] == row)
        for row in range(400)
    ]
    embeddings_df = table(
        spark, EMBEDDING_SCHEMA, zip(range(400), vectors.tolist(), labels.tolist())
    )
    assert collect_sorted_rows(
        group_similar_embeddings(embeddings_df, miss_rate=1e-8, block_rows=16)
    ) == sort_rows(expected)


def test_groups_transitively_and_leaves_edge_case_vectors_unmatched(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ] * 2
    singleton_rows = [
        *(
            (vec_id, vector, 1)
            for vec_id, vector in enumerate(invalid_vectors, start=10)
        ),
        (30, make_unit_vector(0), None),
        (31, make_unit_vector(0), None),
        (32, make_unit_vector(0), 2),
        (33, make_unit_vector(0)[:2], 1),
        (34, make_unit_vector(-21.6), 1),
        (None, make_unit_vector(0), 1),
    ]
    chain_rows = [
        (3, make_unit_vector(0), 1),
        (2, [1e38 * x for x in make_unit_vector(21.5)], 1),
        *[(1, make_unit_vector(43), 1)] * 2,
    ]
    expected_chain = [
        (3, 1, 1, False),
        (2, 3, 1, False),
        (1, 2, 1, True),
        (1, 2, 1, True),
    ]
    result_df = group_similar_embeddings(
        table(spark, EMBEDDING_SCHEMA, singleton_rows + chain_rows)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [
            *expected_chain,
            *((vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(table(spark, EMBEDDING_SCHEMA, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    ids, vectors, labels = map(
        np.array, zip(*queries.read_table(spark, sample, "embeddings").collect())
    )
    link_counts = (
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= MIN_COSINE)
        & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    result_df = queries.dedup_embeddings(spark, sample)
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == sort_rows(
        zip(ids.tolist(), link_counts.tolist())
    )


def test_sample_matches_brute_force_at_low_threshold(spark, sample):
    embeddings_df = queries.read_table(spark, sample, "embeddings")
    ids, vectors, labels = map(np.array, zip(*embeddings_df.collect()))
    link_counts = (
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.3)
        & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    result_df = group_similar_embeddings(embeddings_df, min_cosine=0.3, miss_rate=1e-6)
    assert link_counts.sum() > 50 and collect_sorted_rows(
        result_df, "vec_id", "n_links"
    ) == sort_rows(zip(ids.tolist(), link_counts.tolist()))
