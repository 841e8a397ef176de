import numpy as np
import pytest

from platewise.llm import queries
from platewise.llm.nearest_neighbours import GraphIndex
from platewise.llm.pruned_graph import PrunedGraph
from tests.llm.corpora import with_clashing_columns
from tests.support import collect_sorted_rows


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def assert_recall(
    result, vectors: np.ndarray, query_ids: np.ndarray, min_recall: float
):
    vectors = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = collect_sorted_rows(result), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for query_id, _, neighbour_id, score in rows:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert neighbour_id != query_id and score == pytest.approx(
            similarities[neighbour_id], abs=1e-12
        )
        similarities[query_id] = -2
        hits += neighbour_id in np.argsort(-similarities, kind="stable")[:5]
    assert hits / len(rows) >= min_recall


@pytest.mark.parametrize("shape", ["uniform", "clustered"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(7000, 64))
    if shape == "clustered":
        vectors[:4500] = vectors[rng.integers(0, 6, 4500)] + 0.05 * vectors[:4500]
        vectors[::3] = vectors[0]
    df = make_embeddings(spark, list(enumerate(vectors.tolist())))
    index = GraphIndex.build(df)
    assert index.nodes.selectExpr("sum(size(ids))").first()[0] == len(vectors)
    result = index.search(df.filter("vec_id % 50 = 0"), 5, block_rows=60)
    assert_recall(result, vectors, np.arange(0, len(vectors), 50), 0.95)


def test_recall_on_sample(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    result = queries.embedding_neighbours(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_recall(result, vectors, np.arange(0, len(vectors), 50), 0.95)


def test_handles_invalid_rows_ties_and_fewer_than_k_neighbours(any_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (-3, [4e30, 0.0]),
        (5, [0.0, 2.0]),
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        (8, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 20),
    ]
    df = with_clashing_columns(make_embeddings(any_spark, valid_rows + invalid_rows))
    result = GraphIndex.build(df, shard_rows=2).search(
        df.filter("vec_id NOT IN (7, -3)"), 5
    )
    assert collect_sorted_rows(result) == [
        (0, 1, -3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, 0.0),
        (5, 1, -3, 0.0),
        (5, 2, 0, 0.0),
        (5, 3, 7, 0.0),
    ]


def test_empty_index_or_queries(spark):
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    empty_df = make_embeddings(spark, [])
    for df, query_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert GraphIndex.build(df).search(query_df, 5).count() == 0


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    angles = np.array([0, 0.1, 0.2, 1.0, -0.3])
    graph = PrunedGraph(np.stack([np.cos(angles), np.sin(angles)], axis=1), 4)
    node = np.array([0])
    candidates = np.array([[1, 2, 3, 4]])
    assert graph._prune(node, candidates, 4, alpha=1.0).tolist() == [[1, 4, 5, 5]]
    assert graph._prune(node, candidates, 4, alpha=1.2).tolist() == [[1, 4, 3, 5]]
