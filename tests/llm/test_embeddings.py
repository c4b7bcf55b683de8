"""Test nearest-neighbour search and near-duplicate detection against brute-force cosines."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gainsmith.llm import neighbours, queries
from gainsmith.llm.definitions import NEAR_DUPLICATE_EMBEDDINGS_SQL
from gainsmith.llm.neighbours import SearchParams, build_index, calibrate, search
from gainsmith.llm.similar_vectors import Quantizer, find_similar_vector_groups
from gainsmith.llm.vectors import l2_normalize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_matches_sql,
    embeddings,
    reference_connected_components,
)

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [1.0, -INFINITY],
    [1.0, 0.0, 0.0],
]


def make_embeddings_df(spark, vectors):
    return embeddings(spark, enumerate(vectors.tolist()))


def pairwise_cosines(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def make_vectors_at_cosines(rng, unit_vectors, cosines):
    """Return a random vector with the given cosine similarity to each unit vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def nearest(vectors_df, query_df, k):
    index = build_index(vectors_df)
    search_params = calibrate(index, k)
    return search(index, query_df, k, search_params), search_params.files / len(
        index.pivots
    )


def recall(results, cosines, k):
    for row in results:
        assert row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12)
    return np.mean(
        [row.score >= np.sort(cosines[row.query_id])[-k] - 1e-12 for row in results]
    )


def test_search_on_clustered_vectors_probes_few_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_SHARD", 500)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 32))[[0] * 1000 + list(range(40)) * 50]
    vectors = centroids + 0.2 * rng.standard_normal(centroids.shape)
    vectors *= rng.random((3000, 1))
    vectors_df = make_embeddings_df(spark, vectors)
    results, probed_fraction = nearest(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=5
    )
    results = results.collect()
    assert (
        len(results) == 1500 and recall(results, pairwise_cosines(vectors), 5) >= 0.95
    )
    assert probed_fraction < 0.1


def test_search_scans_probed_posting_lists_across_all_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_SHARD", 20)
    vectors = np.random.default_rng(6).standard_normal((600, 6)).astype(np.float32)
    vectors_df = make_embeddings_df(spark, vectors)
    index = build_index(vectors_df)
    cosines = pairwise_cosines(vectors)
    lists_by_id = {
        row.vec_id: set(row.prefix[: index.postings]) for row in index.entries.collect()
    }
    expected = []
    for query_id in range(0, 600, 20):
        probed_lists = set(np.argsort(-(index.pivots @ vectors[query_id]))[:2])
        candidates = [
            vec_id
            for vec_id in lists_by_id
            if vec_id != query_id and lists_by_id[vec_id] & probed_lists
        ]
        expected.append((query_id, max(candidates, key=cosines[query_id].__getitem__)))
    result_df = search(
        index,
        vectors_df.filter("vec_id % 20 = 0"),
        1,
        SearchParams(files=2, footrule=10**6),
    )
    assert_same_rows(result_df.select("query_id", "vec_id"), expected)


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    source_table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_embeddings(spark, data_dir).collect()
    assert len(results) == 5 * len(range(0, len(source_table), 50))
    assert (
        recall(
            results,
            pairwise_cosines(np.array(source_table["embedding"].to_pylist())),
            5,
        )
        >= 0.93
    )


def test_search_handles_ties_and_invalid_rows(spark):
    duplicates = [(vec_id, [1.0, 0.0]) for vec_id in (9, 3, 7, 5, 8, 3, 3, 3)]
    rows = [*duplicates, (1, [0.0, 2.0]), (2, [-3.0, 4.0]), (None, [1.0, 0.0])]
    rows += enumerate(INVALID_VECTORS, 20)
    vectors_df = embeddings(spark, rows)
    result_df, _ = nearest(
        vectors_df, vectors_df.filter("vec_id IN (1, 3, 9) OR vec_id >= 20"), k=2
    )
    duplicate_matches = [(3, 1, 5, 1.0), (3, 2, 7, 1.0), (9, 1, 3, 1.0), (9, 2, 5, 1.0)]
    assert_same_rows(result_df, [(1, 1, 2, 0.8), (1, 2, 3, 0.0), *duplicate_matches])


@pytest.mark.parametrize("size", [0, 1, 4])
def test_search_with_fewer_than_k_vectors(spark, size):
    vectors_df = make_embeddings_df(
        spark, np.random.default_rng(2).standard_normal((size, 3))
    )
    assert nearest(vectors_df, vectors_df, k=5)[0].count() == size * (size - 1)


def test_quantized_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalize(rng.standard_normal((2000, 100)))
    query_vectors = make_vectors_at_cosines(rng, unit_vectors, np.full(2000, 0.9))
    quantizer = Quantizer.random(100, rng)
    codes, factors = quantizer.encode(quantizer.rotated(unit_vectors))
    errors = (
        np.diag(quantizer.estimates(codes, factors, quantizer.rotated(query_vectors)))
        - 0.9
    )
    z_scores = errors / quantizer.margins(factors, 0.9, confidence=1)
    assert codes.shape == (2000, 2) and abs(errors.mean()) < 0.002
    assert z_scores.std() == pytest.approx(1, abs=0.05) and np.abs(z_scores).max() < 5


def test_groups_match_brute_force_near_threshold_and_in_large_cluster(spark):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.standard_normal((400, 48)))
    near_threshold = make_vectors_at_cosines(
        rng, unit_vectors[:300], rng.uniform(0.93, 0.99, 300)
    )
    large_cluster = make_vectors_at_cosines(
        rng, unit_vectors[[0] * 400], rng.triangular(0.96, 1, 1, 400)
    )
    vectors = np.vstack(
        [unit_vectors, 7 * near_threshold, large_cluster, unit_vectors[[1] * 50]]
    )
    vectors = rng.permutation(vectors)
    adjacency = pairwise_cosines(vectors) >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert_same_rows(
        find_similar_vector_groups(
            make_embeddings_df(spark, vectors), rows_per_cell=8, block_rows=100
        ),
        [
            (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
            for vec_id, root in roots.items()
        ],
    )


def test_near_duplicates_with_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3e38, 1e37]),
        *[(3, [0.0, 1.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 20))
    assert_same_rows(
        find_similar_vector_groups(embeddings(spark, rows + invalid_rows)),
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            *[(3, 1, 3, True)] * 2,
            (None, 0, None, True),
        ]
        + [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows],
    )
    assert find_similar_vector_groups(embeddings(spark, [])).count() == 0


def test_near_duplicates_match_reference_sql(spark, tmp_path):
    vectors = np.random.default_rng(5).standard_normal((300, 5)).tolist() + [
        None,
        [0.0] * 5,
    ]
    embedding_column = pa.array(vectors, pa.list_(pa.float32()))
    source_table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": embedding_column}
    )
    pq.write_table(source_table, tmp_path / "embeddings.parquet")
    groups_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_sql(
        groups_df, NEAR_DUPLICATE_EMBEDDINGS_SQL, str(tmp_path), "embeddings"
    )
