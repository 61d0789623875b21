"""K-means over vectors that lie along a space-filling curve.

Vectors are rounded to whole numbers, so every step is exact and does not
depend on the order of rows.  They are sorted along a Hilbert curve and packed
into blocks with the least and largest value of each component.  From that box
alone most centroids can often be ruled out as the nearest one of any vector of
the block; the vectors are compared with the others only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.llm.common import materialize

#: Vectors of a block, axes of the curve and steps of an axis as a power of two; they affect speed only.
BLOCK, AXES, AXIS_BITS = 256, 8, 7
#: Vectors, at most, from which the axes are found; they affect speed only.
SAMPLE = 10_000
#: Whole components beyond this size could overflow a squared distance.
LARGEST = 1 << 27
#: Up to this size, sums of products are exact in double precision.
EXACT_IN_DOUBLE = 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with whole coordinates below 2^bits, one row a point."""
    x = cells.astype(np.int64).T.copy()
    step = 1 << (bits - 1)
    while step > 1:
        below = step - 1
        for axis in x:
            high = (axis & step) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
        step >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn, step = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while step > 1:
        turn ^= np.where((x[-1] & step) != 0, step - 1, 0)
        step >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for b in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> b & 1)
    return key


def principal_axes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The directions of greatest spread, with the least value along each and the width of its steps."""
    centred = sample - sample.mean(0)
    axes = np.linalg.svd(centred.T @ centred)[0][:, :AXES]
    along = sample @ axes
    return axes, along.min(0), np.maximum(np.ptp(along, axis=0), 1e-9) / (1 << AXIS_BITS)


def possible_nearest(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest one of some vector in the box.

    A centroid is out if another one is closer everywhere in the box.  The
    difference of two squared distances is linear, so its least value lies in a corner.
    """
    c = centroids.astype(np.float64)
    apart = c[None] - c[:, None]
    farthest = np.where(apart > 0, low, high)
    # At [i, j]: the least of distance(x, i) - distance(x, j) over the box; above 0, i is out.
    least = (c**2).sum(1)[:, None] - (c**2).sum(1)[None] + 2 * (apart * farthest).sum(2)
    return np.flatnonzero(~(least > 0.5).any(1))


def assign(block: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, the first of equals, and the squared distance."""
    if max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) < EXACT_IN_DOUBLE:
        near = possible_nearest(low, high, centroids)
        x, c = block.astype(np.float64), centroids[near].astype(np.float64)
        distance = (x**2).sum(1)[:, None] - 2 * (x @ c.T) + (c**2).sum(1)
    else:
        near = np.arange(len(centroids))
        distance = np.stack([((block - one) ** 2).sum(1) for one in centroids], axis=1)
    best = distance.argmin(1)
    return near[best], distance[np.arange(len(block)), best].astype(np.int64)


def pack_blocks(points: DataFrame, size: int) -> DataFrame:
    """(ids, vectors, low, high): `points` in blocks along the Hilbert curve, vectors as one run of bytes."""
    sample = points.where(F.pmod(F.xxhash64("vec_id", "x"), F.lit(max(1, points.count() // SAMPLE))) == 0).select("x").limit(2 * SAMPLE).toPandas()
    axes, start, step = principal_axes(np.stack(sample.x.to_list()).astype(np.float64) if len(sample) else np.zeros((1, size)))

    @F.pandas_udf("long")
    def curve(x: pd.Series) -> pd.Series:
        along = (np.stack(x.to_list()).astype(np.float64) @ axes - start) / step if len(x) else np.zeros((0, axes.shape[1]))
        return pd.Series(hilbert_keys(np.clip(along, 0, (1 << AXIS_BITS) - 1), AXIS_BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [batch.iloc[k : k + BLOCK] for k in range(0, len(batch), BLOCK)]
            stacks = [np.stack(p.x.to_list()).astype(np.int64) for p in parts]
            yield pd.DataFrame({
                "ids": [p.vec_id.astype(object).where(p.vec_id.notna(), None).to_list() for p in parts], "vectors": [s.tobytes() for s in stacks],
                "low": [s.min(0) for s in stacks], "high": [s.max(0) for s in stacks],
            })

    # The hash parts equal vectors, which share a place on the curve, among tasks.
    ordered = points.withColumn("key", curve("x")).withColumn("mixed", F.xxhash64("vec_id"))
    ordered = ordered.repartitionByRange("key", "mixed").sortWithinPartitions("key", "mixed").select("vec_id", "x")
    return ordered.mapInPandas(pack, "ids array<long>, vectors binary, low array<long>, high array<long>")


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each centroid that is the nearest of some vector: how many those are, and their sum."""
    size = centroids.shape[1]

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for vectors, low, high in zip(batch.vectors, batch.low, batch.high, strict=True):
                x = np.frombuffer(vectors, np.int64).reshape(-1, size)
                nearest, _ = assign(x, low, high, centroids)
                counts += np.bincount(nearest, minlength=len(centroids))
                for k in np.unique(nearest):
                    sums[k] += x[nearest == k].sum(0)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": held, "n": counts[held], "sums": list(sums[held])})

    parts = blocks.select("vectors", "low", "high").mapInPandas(total, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[k]) for k in range(size))).alias("sums"))
    return {r.cluster: (r.n, r.sums) for r in totals.collect()}


def centroid_clusters(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, clusters: int = 8,
    rounds: int = 10, scale: int = 1024, seed: str = "3",
) -> DataFrame:
    """The nearest of `clusters` centroids for each vector, after `rounds` rounds of k-means.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (the
    distances summed over the cluster and over all vectors) and centroid_sha256
    (of the final centroid's components as text).  Components become whole
    numbers, floor(scale * x).  The first centroids are the vectors whose id has
    the smallest SHA-256 together with `seed`; new ones are means, rounded down.

    Vectors that are null, of another length, or hold null or non-finite
    components are left out.  Ties go to the smaller centroid number.  Repeated
    rows count each; a null id never starts a centroid while others are left.
    With fewer vectors than `clusters` each of them starts one.  Other columns
    are ignored, whatever their names.  An empty table gives an empty result.
    Components beyond 2^27 after scaling raise an error, as their distances
    would not fit a long.
    """
    vector = F.col(vector_col)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.when(F.abs(x) * scale < LARGEST, x.cast("double") * scale).otherwise(F.raise_error(F.lit("vector component too large")).cast("double"))))
    points = vectors.where((F.size(vector) == size) & whole).select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("x"))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(digest.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return points.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))

    blocks = materialize(pack_blocks(points, size), "vector-blocks")
    for _ in range(rounds):
        centroids = centroids.copy()
        for k, (n, sums) in cluster_totals(blocks, centroids).items():
            centroids[k] = [s // n for s in sums]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors, low, high in batch[["ids", "vectors", "low", "high"]].itertuples(index=False, name=None):
                nearest, distance = assign(np.frombuffer(vectors, np.int64).reshape(-1, size), low, high, centroids)
                yield pd.DataFrame({"vec_id": pd.array(ids, "Int64"), "cluster": nearest, "distance": distance})

    placed = materialize(blocks.mapInPandas(place, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.n for r in placed.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    texts = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = F.array(*(F.struct(F.lit(inertia.get(k, 0)).cast("long").alias("n"), F.lit(t).alias("sha")) for k, t in enumerate(texts)))
    return placed.withColumn("named", named[F.col("cluster")]).select(
        "vec_id", "cluster", "distance", F.col("named.n").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.col("named.sha").alias("centroid_sha256"),
    )
