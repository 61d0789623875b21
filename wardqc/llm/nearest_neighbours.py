"""Approximate nearest neighbours by graphs whose edges point in different directions.

Vectors are dealt into shards of bounded size.  In each shard a greedy search
for every vector proposes neighbours, and pruning keeps the near ones that no
other kept neighbour already leads to.  Queries come in blocks; each block
searches each shard with a beam, and the best results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardqc.llm.common import materialize
from wardqc.llm.embedding_duplicates import is_valid, unit

#: Vectors of a shard and queries of a block on average.
SHARD, BLOCK = 4096, 1024
#: Edges of a vector, candidates that a search keeps while building, and how much shorter a detour must be to drop an edge.
DEGREE, BUILD_BEAM, RELAXED = 32, 48, 1.2
#: Vectors that search, and are linked, at once.
BATCH = 512
#: Shards that meet the queries together at most, and groups of shards below which each shard is a group.
GROUP, GROUPS = 32, 64


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Positions of the up to `beam` nearest vectors found for each query, nearest first; -1 where there are fewer.

    `x` and `queries` have length one.  All queries take a step at once: each
    follows the edges of its nearest vector that it has not followed yet.
    """
    n, width = len(queries), beam + graph.shape[1]
    found, far = np.full((n, width), -1, np.int32), np.full((n, width), np.inf, np.float32)
    seen = np.zeros((n, len(x)), bool)
    live, ids, distance, followed = np.arange(n), found.copy(), far.copy(), np.ones((n, width), bool)
    ids[:, 0], distance[:, 0], followed[:, 0], seen[:, entry] = entry, 2 - 2 * queries @ x[entry], False, True
    while True:
        nearest = np.where(followed, np.inf, distance).argmin(1)
        going = ~followed[np.arange(len(live)), nearest]
        if not going.all():
            found[live[~going]], far[live[~going]] = ids[~going], distance[~going]
            live, ids, distance, followed, nearest = live[going], ids[going], distance[going], followed[going], nearest[going]
        if not len(live):
            break
        row = np.arange(len(live))
        followed[row, nearest] = True
        near = graph[ids[row, nearest]]
        new = (near >= 0) & ~seen[live[:, None], near]
        seen[live[:, None], np.where(new, near, entry)] = True
        ids[:, beam:], followed[:, beam:] = np.where(new, near, -1), ~new
        distance[:, beam:] = np.where(new, 2 - 2 * np.matmul(x[near], queries[live][:, :, None])[:, :, 0], np.inf)
        best = np.argpartition(distance, beam - 1, axis=1)
        ids, distance, followed = (np.take_along_axis(a, best, 1) for a in (ids, distance, followed))
        ids[:, beam:], distance[:, beam:], followed[:, beam:] = -1, np.inf, True
    return np.take_along_axis(found, far.argsort(1, kind="stable"), 1)[:, :beam]


def prune(x: np.ndarray, own: np.ndarray, proposed: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to DEGREE neighbours for each vector of `own` out of the `proposed` ones (-1: none).

    The nearest is kept, and every other one that is closer to it by the factor
    `relaxed` than to the vector itself goes; then the nearest of the rest, and so on.
    """
    row, near = np.arange(len(own))[:, None], x[proposed]
    distance = 2 - 2 * np.matmul(near, x[own][:, :, None])[:, :, 0]
    distance[(proposed < 0) | (proposed == own[:, None])] = np.inf
    order = distance.argsort(1)[:, : 3 * DEGREE]
    proposed, distance, near = proposed[row, order], distance[row, order], near[row, order]
    between = (2 - 2 * np.matmul(near, near.transpose(0, 2, 1))) * np.float32(relaxed**2)
    kept, open_, row = np.full((len(own), DEGREE), -1, np.int32), np.isfinite(distance), row[:, 0]
    for k in range(DEGREE):
        first = open_.argmax(1)
        some = open_[row, first]
        if not some.any():
            break
        kept[some, k] = proposed[row, first][some]
        open_ &= between[row, first] > distance
        open_[row, first] = False
    return kept


def build_graph(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each vector (-1: none) and the vector where searches start.  `x` has rows of length one, all different."""
    rng = np.random.default_rng(0)
    graph = rng.integers(0, len(x), (len(x), DEGREE)).astype(np.int32)
    entry = int((x @ x.mean(0)).argmax())
    for part in np.array_split(rng.permutation(len(x)), len(x) // BATCH + 1):
        proposed = beam_search(x, graph, entry, x[part], BUILD_BEAM)
        graph[part] = prune(x, part, np.concatenate([proposed, graph[part]], axis=1), RELAXED)
        # Each new neighbour gets an edge back, and is pruned again.
        start, end = np.repeat(part, DEGREE), graph[part].ravel()
        start, end = start[end >= 0], end[end >= 0]
        order = end.argsort(kind="stable")
        target, first, count = np.unique(end[order], return_index=True, return_counts=True)
        back = np.full((len(target), count.max(initial=0)), -1, np.int32)
        back[np.repeat(np.arange(len(target)), count), np.arange(len(order)) - np.repeat(first, count)] = start[order]
        for some in np.array_split(np.arange(len(target)), len(target) // BATCH + 1):
            width = count[some].max(initial=0)
            graph[target[some]] = prune(x, target[some], np.concatenate([graph[target[some]], back[some, :width]], axis=1), RELAXED)
    return graph, entry


def stacked(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones filled up with zeros."""
    x = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for k, v in enumerate(vectors):
        x[k, : len(v)] = v
    return x


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the vectors in the last axis.  They are first scaled by powers of two, which changes no digit."""
    a, b = (np.ldexp(v, -np.frexp(np.abs(v).max(-1, keepdims=True))[1]) for v in (a, b))
    return (a * b).sum(-1) / (np.sqrt((a * a).sum(-1)) * np.sqrt((b * b).sum(-1)))


def shard_graphs(rows: DataFrame, k: int, kind: str) -> DataFrame:
    """(shard, size, ids, members, vectors, edges, entry): the graph of each shard over its different vectors.

    Equal vectors are one point of the graph, with their k + 1 smallest ids:
    no query can need more of them.  `kind` is the NumPy type that holds the components exactly.
    """

    def build(group: pd.DataFrame) -> pd.DataFrame:
        x, place = np.unique(stacked(group.vector), axis=0, return_inverse=True)
        members = pd.DataFrame({"place": place.ravel(), "id": group.vec_id.to_numpy()}).drop_duplicates().sort_values(["place", "id"])
        members = members.groupby("place").head(k + 1)
        graph, entry = build_graph(unit(pd.Series(list(x)), x.shape[1]).astype(np.float32))
        return pd.DataFrame({
            "shard": [group.shard.iloc[0]], "size": [x.shape[1]], "ids": [members.id.to_numpy(np.int64).tobytes()],
            "members": [np.bincount(members.place, minlength=len(x)).astype(np.int64).tobytes()], "vectors": [x.astype(kind).tobytes()], "edges": [graph.tobytes()], "entry": [entry],
        })

    return rows.groupBy("shard").applyInPandas(build, "shard int, size int, ids binary, members binary, vectors binary, edges binary, entry int")


def query_blocks(queries: DataFrame, blocks: int, kind: str) -> DataFrame:
    """(width, query_ids, queries): the queries in blocks, vectors as one run of bytes."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        x = stacked(group.vector)
        return pd.DataFrame({"width": [x.shape[1]], "query_ids": [group.query_id.to_numpy(np.int64).tobytes()], "queries": [x.astype(kind).tobytes()]})

    dealt = queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
    return dealt.applyInPandas(pack, "width int, query_ids binary, queries binary")


def search_shards(pairs: DataFrame, k: int, beam: int, kind: str) -> DataFrame:
    """(query_id, vec_id, score): for each query of a block its k nearest vectors found in a shard."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                size = max(p.size, p.width)
                x = np.zeros((len(p.members) // 8, size))
                x[:, : p.size] = np.frombuffer(p.vectors, kind).reshape(-1, p.size)
                queries = np.zeros((len(p.query_ids) // 8, size))
                queries[:, : p.width] = np.frombuffer(p.queries, kind).reshape(-1, p.width)
                names, ids = np.frombuffer(p.query_ids, np.int64), np.frombuffer(p.ids, np.int64)
                count = np.frombuffer(p.members, np.int64)
                first, graph = count.cumsum() - count, np.frombuffer(p.edges, np.int32).reshape(-1, DEGREE)
                short = unit(pd.Series(list(x)), size).astype(np.float32)
                for part in np.array_split(np.arange(len(names)), len(names) // BATCH + 1):
                    near = beam_search(short, graph, p.entry, unit(pd.Series(list(queries[part])), size).astype(np.float32), beam)
                    row, col = np.nonzero(near >= 0)
                    point = near[row, col]
                    score = np.concatenate([cosines(queries[part[r]], x[c]) for r, c in zip(np.array_split(row, 16), np.array_split(point, 16), strict=True)])
                    # Every id of a point takes its score.
                    each = np.repeat(np.arange(len(point)), count[point])
                    offset = np.arange(len(each)) - np.repeat(count[point].cumsum() - count[point], count[point])
                    found = pd.DataFrame({"query_id": names[part[row[each]]], "vec_id": ids[first[point[each]] + offset], "score": score[each]})
                    found = found[found.query_id != found.vec_id].sort_values(["score", "vec_id"], ascending=[False, True])
                    yield found.groupby("query_id", sort=False).head(k)

    return pairs.mapInPandas(search, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, every: int = 50, k: int = 5, beam: int = 96, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each vector whose id is divisible by `every` the `k` nearest other vectors found, by cosine.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the
    original vectors in double precision; ties go to the smaller id.  A query
    gets fewer rows if there are fewer than `k` other vectors.  A larger `beam`
    finds more of the true neighbours and takes longer.

    Vectors that are null, all zero or hold null or non-finite components, and
    rows without an id, take no part.  Rows equal in id and vector count once; if an id has several
    vectors, each can be found, and the smallest one is the query.  Vectors of
    different lengths are compared as if the shorter one ended in zeros.  Other
    columns are ignored, whatever their names.  An empty table gives an empty result.
    """
    kind = "float32" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "float64"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & is_valid(F.col("vector")))
    asked = rows.where(F.col("vec_id") % every == 0).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    size = rows.agg(F.count("*").alias("all"), F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    shards, blocks = -(-size.all // SHARD) or 1, -(-size.queries // BLOCK) or 1

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    graphs = materialize(shard_graphs(dealt, k, kind), "neighbour-graphs")
    packed = materialize(query_blocks(asked, blocks, kind), "neighbour-queries")
    # Every group of shards gets a copy of all queries, which together are too much to broadcast, however few the queries.
    groups = min(shards, max(GROUPS, shards // GROUP))
    copies = packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = copies.hint("merge").join(graphs.withColumn("group", F.col("shard") % groups), "group")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return search_shards(pairs, k, beam, kind).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
