"""Approximate nearest neighbours by layered small-world graphs, one for each shard.

Every shard of vectors gets its own graph, stored as flat arrays of neighbour
numbers.  A search starts at the top layer, walks towards the query, and
widens on the bottom layer; the shards' answers are merged.  All queries of a
batch take their steps together, so the work is done by array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.scratch import saved

#: Neighbours of a vector on each layer; twice as many on the bottom one.
LINKS = 16
#: Vectors kept in view while placing a new vector, and while answering a query.
VIEW, WIDE_VIEW = 48, 200
#: Vectors that join a graph together, and queries searched together.
TOGETHER = 1024


class Graph(NamedTuple):
    """Unit vectors, and for each layer the vectors on it with their neighbours (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int


def _search_layer(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, view: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``view`` nearest vectors that a walk from ``starts`` finds for each query, nearest first."""
    rows = np.arange(len(queries))[:, None]
    found = np.full((len(queries), view), -1)
    near = np.full((len(queries), view), -np.inf, np.float32)
    done = np.ones((len(queries), view), bool)
    found[:, : starts.shape[1]] = starts
    near[:, : starts.shape[1]] = np.einsum("qsd,qd->qs", vectors[starts], queries)
    done[:, : starts.shape[1]] = False
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for no vector
    seen[rows, starts] = True
    seen[:, -1] = True
    active = np.arange(len(queries))
    while len(active):
        open_near = np.where(done[active], -np.inf, near[active])
        best = np.argpartition(-open_near, min(3, view - 1), axis=1)[:, :4]
        live = np.isfinite(open_near[np.arange(len(active))[:, None], best])
        keep = live.any(axis=1)
        active, best, live = active[keep], best[keep], live[keep]
        if not len(active):
            break
        own = active[:, None]
        done[own, best] = True
        next_ = np.where(live[:, :, None], links[found[own, best]], -1).reshape(len(active), -1)
        next_ = np.sort(next_, axis=1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        next_[seen[own, next_]] = -1
        seen[own, next_] = True
        score = np.einsum("qsd,qd->qs", vectors[next_], queries[active])
        score[next_ < 0] = -np.inf
        all_near = np.concatenate([near[active], score], axis=1)
        top = np.argpartition(-all_near, view - 1, axis=1)[:, :view]
        line = np.arange(len(active))[:, None]
        near[active] = all_near[line, top]
        found[active] = np.concatenate([found[active], next_], axis=1)[line, top]
        done[active] = np.concatenate([done[active], ~np.isfinite(score)], axis=1)[line, top]
    order = np.argsort(-near, axis=1, kind="stable")
    return found[rows, order], near[rows, order]


def _spread(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Of the vectors ``near`` each own one (nearest first), up to ``count`` that lie in different directions."""
    to_own = np.einsum("qsd,qd->qs", vectors[near], vectors[own])
    valid = (near >= 0) & (near != own[:, None])
    between = np.einsum("qsd,qtd->qst", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        hidden = (chosen & (between[:, i] > to_own[:, i, None])).any(axis=1)
        chosen[:, i] = valid[:, i] & ~hidden & (chosen.sum(axis=1) < count)
    # Fill up with the nearest of those left out.
    rank = np.where(chosen, 0, np.where(valid, 1, 2)) * near.shape[1] + np.arange(near.shape[1])
    order = np.argsort(rank, axis=1)[:, :count]
    line = np.arange(len(own))[:, None]
    return np.where(valid[line, order], near[line, order], -1)


def _link(vectors: np.ndarray, links: np.ndarray, own: np.ndarray, near: np.ndarray) -> None:
    """Join new vectors to those near them, in both directions, keeping the most useful links."""
    count = links.shape[1]
    links[own] = _spread(vectors, own, near, count)
    back, new = links[own].ravel(), np.repeat(own, count)
    back, new = back[back >= 0], new[back >= 0]
    order = np.argsort(back, kind="stable")
    back, new = back[order], new[order]
    targets, first, held = np.unique(back, return_index=True, return_counts=True)
    for start in range(0, int(held.max(initial=0)), count):  # at most ``count`` new links for each target at once
        part = np.flatnonzero(held > start)
        places = first[part, None] + start + np.arange(count)
        inside = np.arange(count) + start < held[part, None]
        extra = np.where(inside, new[np.minimum(places, len(new) - 1)], -1)
        at = targets[part]
        both = np.concatenate([links[at], extra], axis=1)
        score = np.where(both < 0, -np.inf, np.einsum("qsd,qd->qs", vectors[both], vectors[at]))
        line = np.arange(len(at))[:, None]
        links[at] = _spread(vectors, at, both[line, np.argsort(-score, axis=1, kind="stable")], count)


def build_graph(vectors: np.ndarray, seed: int = 7) -> Graph:
    """Graph of distinct unit vectors.  Each layer holds about one in ``LINKS`` vectors of the one below."""
    size = len(vectors)
    heights = np.minimum(np.random.default_rng(seed).geometric(1 - 1 / LINKS, size) - 1, 8)
    order = np.argsort(-heights, kind="stable")  # the top layers come first, so every vector has an entry
    layers = [np.full((size + 1, LINKS * (1 if layer else 2)), -1) for layer in range(int(heights.max(initial=0)) + 1)]
    entry = int(order[0])
    start = 1
    while start < size:
        own = order[start : start + min(start, TOGETHER)]
        at = np.full((len(own), 1), entry)
        for layer in range(len(layers) - 1, -1, -1):
            on = heights[own] >= layer
            found, _ = _search_layer(vectors, layers[layer], vectors[own], at, VIEW if on.any() else 1)
            if on.any():
                peers = own[on]
                among = vectors[peers] @ vectors[peers].T
                np.fill_diagonal(among, -np.inf)
                close = np.argsort(-among, axis=1)[:, : LINKS * 2]
                both = np.concatenate([found[on], np.where(len(peers) > 1, peers[close], -1)], axis=1)
                score = np.where(both < 0, -np.inf, np.einsum("qsd,qd->qs", vectors[both], vectors[peers]))
                line = np.arange(len(peers))[:, None]
                _link(vectors, layers[layer], peers, both[line, np.argsort(-score, axis=1, kind="stable")[:, :VIEW]])
            at = found[:, :1]
        start += len(own)
    return Graph(vectors, layers, entry)


def search_graph(graph: Graph, queries: np.ndarray, count: int) -> np.ndarray:
    """Numbers of about the ``count`` nearest vectors of each query (-1: none)."""
    wide = max(WIDE_VIEW, 2 * count)
    if len(graph.vectors) <= wide:
        return np.argsort(-(queries @ graph.vectors.T), axis=1, kind="stable")
    at = np.full((len(queries), 1), graph.entry)
    for links in graph.layers[:0:-1]:
        at = _search_layer(graph.vectors, links, queries, at, 1)[0]
    return _search_layer(graph.vectors, graph.layers[0], queries, at, wide)[0]


#: Distinct vectors in a shard's graph, and queries that search a shard in one task.
SHARD_SIZE, QUERIES_AT_ONCE = 16_384, 16_384
GRAPH = "shard int, width int, vectors binary, ids binary, offsets binary, layers array<binary>, entry int"


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components, as 64-bit numbers."""
    vectors = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(
        F.col("vec_id").isNotNull() & ~F.coalesce(F.exists("vector", bad), F.lit(True)) & F.exists("vector", lambda x: x != 0)
    )


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, whose inner products with a query rank as those of ``vectors`` do."""
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    rest = np.sqrt(np.maximum(0, longest - squares))
    return (np.hstack([vectors, rest[:, None]]) / np.sqrt(longest)).astype(np.float32)


def _build(table: pa.Table) -> pa.Table:
    vectors = _flat(table.column("vector"))
    graph = build_graph(_lengthened(vectors))
    ids = table.column("ids").combine_chunks()
    return pa.table(
        {
            "shard": table.column("shard")[:1],
            "width": table.column("width")[:1],
            "vectors": [vectors.tobytes()],
            "ids": [ids.flatten().to_numpy().tobytes()],
            "offsets": [(ids.offsets.to_numpy() - ids.offsets[0].as_py()).astype(np.int32).tobytes()],
            "layers": pa.array([[links.astype(np.int32).tobytes() for links in graph.layers]], pa.list_(pa.binary())),
            "entry": pa.array([graph.entry], pa.int32()),
        }
    )


def build_index(vectors: DataFrame, keep: int) -> DataFrame:
    """One graph for each shard of distinct vectors, as flat arrays.

    Equal vectors are one node, which names its ``keep`` smallest ids; no
    answer of fewer than ``keep`` rows needs more.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = saved(
        vectors.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= keep)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    shards = max(1, -(-nodes.count() // SHARD_SIZE))
    placed = nodes.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    return saved(placed.groupBy("shard", "width").applyInArrow(_build, GRAPH), "graphs")


def nearest(table: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """About the ``count`` nearest vectors, by inner product, of each row that ``queries`` selects.

    ``table`` has ``vec_id`` and ``embedding``.  A query's own row is no
    candidate.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the exact inner product of the vectors found; ties go to the
    smaller ``vec_id``.  Null or zero vectors, and those with a null or
    infinite component, take no part; vectors of different length never meet.
    """
    vectors = usable_vectors(table)
    graphs = build_index(vectors, count + 1)
    asked = saved(vectors.where(queries), "queries")
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    # One row for each ``SHARD_SIZE`` vectors; sent to the queries, which mostly share one width.
    shards = graphs.select("width", F.col("shard").alias("_shard"))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    sent = (
        asked.withColumn("width", F.size("vector"))
        .join(F.broadcast(shards), "width")
        .select("vec_id", "vector", "width", F.col("_shard").alias("shard"), block.alias("block"))
    )
    dealt = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pa.Table, graphs: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for row in graphs.to_pylist() if len(asked) else ():
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            layers = [np.frombuffer(x, np.int32).reshape(len(vectors) + 1, -1) for x in row["layers"]]
            graph = Graph(_lengthened(vectors), layers, row["entry"])
            ids, offsets = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["offsets"], np.int32)
            own, all_queries = asked.column("vec_id").to_numpy(), _flat(asked.column("vector"))
            for start in range(0, len(own), TOGETHER):
                queries, query_ids = all_queries[start : start + TOGETHER], own[start : start + TOGETHER]
                unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
                near = search_graph(graph, np.pad(unit, ((0, 0), (0, 1))).astype(np.float32), count + 1)[:, : count * 2]
                line, place = np.nonzero(near >= 0)
                nodes = near[line, place]
                score = np.einsum("nd,nd->n", queries[line], vectors[nodes])
                held = np.diff(offsets)[nodes]
                each = np.repeat(np.arange(len(nodes)), held)
                at = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + offsets[nodes][each]
                found.append((query_ids[line][each], ids[at], score[each]))
        query, vec, score = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((vec, -score, query))
        query, vec, score = (c[order][(query != vec)[order]] for c in (query, vec, score))
        _, first, size = np.unique(query, return_index=True, return_counts=True)
        keep = np.arange(len(query)) - np.repeat(first, size) < count
        return pa.table({"query_id": query[keep], "vec_id": vec[keep], "score": score[keep]})

    found = (
        sent.groupBy("shard", "width", "block")
        .cogroup(dealt.groupBy("shard", "width", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
