"""Approximate nearest neighbours by largest inner product, over sharded search graphs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.llm.common import cut_lineage
from boxstream.llm.neighbour_graph import NONE, beam_search, build_graph
from boxstream.llm.vectors import finite_vectors, vector_lists

# Queries that one task searches a shard for, and those it works on at once.
QUERY_BLOCK = 100_000
_AT_ONCE = 1024


def searchable(embedding: str | Column) -> Column:
    """True for vectors that have only finite components and are not all zero."""
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def _on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 at most, with one more component that fills them up to it.

    Between such vectors and a query without the last component, the nearest
    one is that of the largest inner product.
    """
    largest = np.abs(vectors).max(initial=0) or 1.0
    scaled = vectors / largest
    squares = np.einsum("ij,ij->i", scaled, scaled)
    most = squares.max(initial=0) or 1.0
    return np.column_stack([scaled / math.sqrt(most), np.sqrt(np.maximum(0, 1 - squares / most))]).astype(np.float32)


def _build_shard(degree: int, width: int, slack: float):
    def run(shard: pa.Table) -> pa.Table:
        kind = shard.schema.field("embedding").type.value_type
        rows, vectors = finite_vectors(shard.column("embedding").combine_chunks())
        vectors = vectors + 0.0  # -0.0 equals 0.0
        as_bytes = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))[:, 0]
        _, first, node = np.unique(as_bytes, return_index=True, return_inverse=True)
        vectors = vectors[first]
        named = pa.table({"node": node, "id": shard.column("vec_id").take(pa.array(rows))}).sort_by([("node", "ascending"), ("id", "ascending")])
        ends = np.searchsorted(named.column("node").to_numpy(), np.arange(len(vectors) + 1)).astype(np.int32)
        edges, start = build_graph(_on_sphere(vectors), degree, width, slack)
        used = edges != NONE
        return pa.table({
            "shard": pa.array(np.full(len(vectors), shard.column("shard")[0].as_py()), pa.int32()),
            "node": pa.array(np.arange(len(vectors)), pa.int32()),
            "start": pa.array(np.arange(len(vectors)) == start),
            "ids": pa.ListArray.from_arrays(ends, named.column("id").combine_chunks()),
            "embedding": vector_lists(vectors, kind),
            "edges": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(used.sum(1))]).astype(np.int32), pa.array(edges[used], pa.int32())),
        })

    return run


def build_index(vectors: DataFrame, k: int = 20, shard_rows: int = 16384, degree: int = 32, width: int = 64, slack: float = 1.2) -> DataFrame:
    """A search graph per shard over all vectors, for searches of up to k neighbours.

    `vectors` has vec_id and embedding. Equal vectors are one node, which keeps
    their k + 1 smallest ids: of equally near vectors those come first, and one
    may be the query's own. Vectors are dealt to shards at random by their
    content, about `shard_rows` to each, and every shard's graph is built in
    one task. Larger shards make searches cheaper and tasks longer.

    Result: shard, node (its number within the shard), start (where searches
    begin), ids, embedding and edges (nodes of the same shard). Rows without a
    vec_id and vectors that are not searchable() are left out. Rows that repeat
    both id and vector count once. An empty table gives an empty index.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & searchable("embedding"))
    # A very common vector sends k + 1 ids from each task, not all its rows.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable.withColumn("_n", F.dense_rank().over(equal)).where(F.col("_n") <= k + 1).drop("_n")
    kept = kept.withColumn("_last", F.lag("vec_id").over(equal)).where("_last IS NULL OR _last != vec_id").drop("_last")
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    id_type, vector_type = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "embedding"))
    schema = f"shard int, node int, start boolean, ids array<{id_type}>, embedding {vector_type}, edges array<int>"
    return cut_lineage(dealt.groupBy("shard").applyInArrow(_build_shard(degree, width, slack), schema))


def _search_shard(k: int, width: int):
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        asked, wanted = finite_vectors(queries.column("embedding").combine_chunks()) if len(queries) else ([], np.zeros((0, 0)))
        found = {"row": [np.zeros(0, np.int64)], "node": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        shard = shard.sort_by("node")
        if len(shard) and len(asked):
            _, vectors = finite_vectors(shard.column("embedding").combine_chunks())
            size = max(vectors.shape[1], wanted.shape[1])
            vectors, wanted = (np.pad(v, ((0, 0), (0, size - v.shape[1]))) for v in (vectors, wanted))
            lists = shard.column("edges").combine_chunks()
            counts = pc.list_value_length(lists).to_numpy()
            edges = np.full((len(vectors), int(counts.max(initial=1))), NONE, np.int64)
            edges[np.arange(edges.shape[1]) < counts[:, None]] = lists.flatten().to_numpy()
            start = int(np.argmax(shard.column("start").to_numpy()))
            points = _on_sphere(vectors)
            for i in range(0, len(wanted), _AT_ONCE):
                part = wanted[i : i + _AT_ONCE]
                ahead = part / np.abs(part).max(1, keepdims=True)
                ahead = np.column_stack([ahead / np.linalg.norm(ahead, axis=1, keepdims=True), np.zeros(len(part))]).astype(np.float32)
                nodes = np.sort(beam_search(points, edges, start, ahead, width)[0], 1)
                scores = np.where(nodes == NONE, -np.inf, np.einsum("ij,ikj->ik", part, vectors[nodes]))
                best = np.argsort(-scores, 1, kind="stable")[:, : k + 1]
                row, column = np.nonzero(np.take_along_axis(nodes, best, 1) != NONE)
                at = best[row, column]
                found["row"].append(row + i)
                found["node"].append(nodes[row, at])
                found["score"].append(scores[row, at])
        row, node, score = (np.concatenate(found[c]) for c in ("row", "node", "score"))
        rows = pa.array(np.asarray(asked, np.int64)[row])
        return pa.table({"query_id": queries.column("query_id").take(rows), "score": score, "ids": shard.column("ids").take(pa.array(node))})

    return run


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, width: int = 128) -> DataFrame:
    """The k nearest vectors that a beam search of every shard finds for each query.

    `queries` has query_id and embedding; a vector with the id of the query is
    not among its results. A wider beam finds more of the true neighbours.

    Result: query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. Queries without an id and
    those whose vector is not searchable() have no result; of rows that repeat
    a query_id the one with the smallest vector counts. An empty index or no
    queries give an empty result.
    """
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    usable = queries.select("query_id", "embedding").where(F.col("query_id").isNotNull() & searchable("embedding"))
    asked = cut_lineage(usable.groupBy("query_id").agg(F.min("embedding").alias("embedding")))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    # Every shard meets every block of queries in a task of its own.
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    right = right.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    query_type = queries.schema["query_id"].dataType.simpleString()
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        _search_shard(k, width), f"query_id {query_type}, score double, ids array<{id_type}>"
    )
    near = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
