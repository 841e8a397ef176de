"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Rows are hash-partitioned by id into shards of bounded size, which also avoids skew from duplicate
vectors. Within a shard, identical vectors share one node. Queries are partitioned into blocks,
each block searches every shard, and the per-shard top results are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, size, xxhash64

from platewise.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets
from platewise.llm.pruned_graph import BATCH, PrunedGraph
from platewise.llm.storage import materialize, tasks_for
from platewise.plans.joins import explode_range
from platewise.plans.ranking import check_limit, top_n

SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 8192

_NODE_SCHEMA = (
    "dimension int, shard long, node long, ids array<long>, vector array<double>, "
    "edges array<int>, entry boolean"
)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index whose materialized `nodes` hold the ids, vectors and edges.

    Indexed rows and queries need `vec_id` and `embedding`; other columns are ignored. Rows are
    skipped if the id is null or the vector is null, empty, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector. Only vectors of the same
    dimension are compared. An empty index or query set yields no results.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 32,
        beam: int = 48,
        alpha: float = 1.2,
        shard_rows: int = SHARD_ROWS,
    ) -> "GraphIndex":
        """Build the index. A beam search of width `beam` finds each node's candidate neighbours,
        which are pruned to `degree` using the relaxation factor `alpha`."""
        if min(degree, beam, alpha, shard_rows) < 1:
            raise ValueError(
                "degree, beam, alpha and shard_rows must each be at least 1"
            )
        vectors, n_shards = _partition_vectors(embeddings, "shard", shard_rows)
        nodes = (
            vectors.repartition(
                tasks_for(embeddings, 4 * n_shards), "dimension", "shard"
            )
            .groupBy("dimension", "shard")
            .applyInArrow(
                lambda shard: _build_shard(shard, degree, beam, alpha), _NODE_SCHEMA
            )
        )
        return cls(materialize(nodes), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 96,
        block_rows: int = QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Find each query's `k` approximate nearest neighbours, excluding the query's own id.

        Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the cosine similarity of the
        original vectors in double precision. Ties go to the smaller id.
        """
        check_limit(k)
        vectors, n_blocks = _partition_vectors(queries, "block", block_rows)
        group_keys = ["dimension", "shard", "block"]
        n_tasks = tasks_for(queries, 4 * n_blocks * self.shards)
        vectors = vectors.withColumn("shard", explode_range(lit(self.shards)))
        nodes = self.nodes.withColumn("block", explode_range(lit(n_blocks)))
        query_groups, node_groups = (
            df.repartition(n_tasks, *group_keys).groupBy(group_keys)
            for df in (vectors, nodes)
        )
        hits = query_groups.cogroup(node_groups).applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, max(beam, k + 1)),
            "query_id long, vec_id long, score double",
        )
        top_k = top_n(hits, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors hashed into groups of about `group_size`, and the group count."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors = materialize(
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    n_groups = max(1, math.ceil(vectors.count() / group_size))
    group_id = pmod(xxhash64("vec_id"), lit(n_groups))
    return (
        vectors.withColumns({"dimension": size("vector"), group_col: group_id}),
        n_groups,
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _build_shard(shard: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors, first_indices, node_indices, counts = np.unique(
        _to_matrix(shard["vector"]),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    ids_by_node = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), ids[np.argsort(node_indices, kind="stable")]
    )
    permutation = np.argsort(mix64(ids[first_indices].view(np.uint64)))
    vectors = vectors[permutation]
    graph = PrunedGraph.build(np.divide(*_scale_vectors(vectors)), degree, beam, alpha)
    node_ids = np.arange(len(vectors))
    return pa.table(
        {
            "dimension": shard["dimension"][: len(vectors)],
            "shard": shard["shard"][: len(vectors)],
            "node": node_ids,
            "ids": ids_by_node.take(permutation),
            "vector": _lists(vectors),
            "edges": _lists(graph.edges[:-1]),
            "entry": np.isin(node_ids, graph.entries()),
        }
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, beam: int) -> pa.Table:
    if not (len(block) and len(shard)):
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    (vectors, norms), edges = _scale_vectors(_to_matrix(shard["vector"])), _to_matrix(
        shard["edges"]
    )
    graph = PrunedGraph(vectors / norms, edges.shape[1])
    graph.edges[:-1] = edges
    entry_points = np.flatnonzero(shard["entry"].to_numpy())
    # Identical vectors rank by id, so keep the smallest k, plus one in case the query is among them.
    candidate_ids = pc.list_slice(shard["ids"], 0, k + 1).combine_chunks()

    hits = []
    for start in range(0, len(block), BATCH):
        batch = block[start : start + BATCH]
        queries, query_norms = _scale_vectors(_to_matrix(batch["vector"]))
        neighbours, _ = graph.search(
            (queries / query_norms).astype(np.float32), entry_points, beam
        )
        query_idx, beam_idx = np.nonzero(neighbours != graph.none)
        node_ids = neighbours[query_idx, beam_idx]
        scores = (queries[query_idx] * vectors[node_ids]).sum(axis=1) / (
            query_norms[query_idx] * norms[node_ids]
        )[:, 0]
        ids_by_hit = candidate_ids.take(node_ids)
        hit_idx = ids_by_hit.value_parent_indices().to_numpy()
        ids = ids_by_hit.flatten().to_numpy()
        query_ids = batch["vec_id"].to_numpy()[query_idx[hit_idx]]
        scores = scores[hit_idx]
        order = np.lexsort((ids, -scores, query_ids))
        order = order[ids[order] != query_ids[order]]
        top_k = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
        hits.append(
            pa.table([query_ids[top_k], ids[top_k], scores[top_k]], schema=_HITS_SCHEMA)
        )
    return pa.concat_tables(hits)
