"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells.  A
vector lies in one cell and visits the nearest cells, in the order of a
multi-sequence traversal, as far as it takes to meet the near copies of a sample.  Cosines of the vectors that meet in a cell decide.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardqc.llm.common import components, materialize
from wardqc.llm.near_duplicates import spanning

#: Vectors that fit the codebooks at most, vectors that a cell holds on average, and codewords of a half at most.
SAMPLE, CELL_SIZE, CODEWORDS = 20_000, 64, 256
#: Vectors of each side that meet in one task's group; larger cells become several groups.
GROUP = 1024
#: Vectors whose true copies tell how far to go, and the factor by which to go further.
PROBES, MARGIN = 1000, 1.1
#: More than the rounding errors of a squared distance.
ROUNDING = 1e-9


def fit_codebook(half: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """K-means by Lloyd's steps from distinct random vectors."""
    distinct = np.unique(half, axis=0)
    words = distinct[np.random.default_rng(0).permutation(len(distinct))[:size]]
    for _ in range(rounds):
        nearest = ((words**2).sum(1) - 2 * half @ words.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.stack([np.bincount(nearest, column, len(words)) for column in half.T], axis=1)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def beyond_border(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance from each vector to each codeword's side of the border with the vector's own codeword."""
    distance = (half**2).sum(1)[:, None] + (words**2).sum(1) - 2 * half @ words.T
    own = distance.argmin(1)
    apart = np.sqrt(np.maximum((words**2).sum(1)[own][:, None] + (words**2).sum(1) - 2 * words[own] @ words.T, 1e-12))
    border = (distance - distance[np.arange(len(half)), own][:, None]) / (2 * apart)
    border[np.arange(len(half)), own] = 0
    return np.maximum(border, 0) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[int]:
    """Cells of the grid in order of rising distance sum, up to `reach`: the multi-sequence traversal."""
    by_first, by_second = first.argsort(kind="stable"), second.argsort(kind="stable")
    cells, heap, seen = [], [(0.0, 0, 0)], {(0, 0)}
    while heap:
        distance, i, j = heapq.heappop(heap)
        if distance > reach:
            break
        cells.append(int(by_first[i]) * len(second) + int(by_second[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (float(first[by_first[a]] + second[by_second[b]]), a, b))
    return cells


def unit(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are filled up with zeros."""
    x = np.zeros((len(vectors), size))
    for k, v in enumerate(vectors):
        x[k, : len(v)] = v
    x /= np.abs(x).max(1, initial=1e-300, keepdims=True)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def is_valid(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cell_distance(x: np.ndarray, y: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """How far each vector of `x` has to go to visit the cell of the same row of `y`."""
    half, row = books[0].shape[1], np.arange(len(x))
    total = np.zeros(len(x))
    for a, b, words in ((x[:, :half], y[:, :half], books[0]), (x[:, half:], y[:, half:], books[1])):
        total += beyond_border(a, words)[row, ((words**2).sum(1) - 2 * b @ words.T).argmin(1)]
    return total


def visiting_distance(classes: DataFrame, sample: np.ndarray, books: list[np.ndarray], cosine: float) -> float:
    """How far vectors have to go to meet their near copies.

    It is the larger of two measured distances: that of the true copies of
    PROBES vectors among all, and that of made-up copies just within
    `cosine`, which differ as other vectors of the sample do.  The latter covers
    copies that have no like among the probes, also where vectors vary in few
    directions.  No copy is further away than the squared distance of two vectors.
    """
    size, farthest = sample.shape[1], 2 - 2 * cosine + ROUNDING
    rng = np.random.default_rng(0)
    other = sample[rng.permutation(len(sample))] - sample[rng.permutation(len(sample))]
    other -= (other * sample).sum(1, keepdims=True) * sample
    length = np.linalg.norm(other, axis=1, keepdims=True)
    made = cosine * sample + np.sqrt(1 - cosine**2) * np.divide(other, length, out=np.zeros_like(other), where=length > 1e-9)
    needed = float(cell_distance(sample, made, books).max(initial=0))

    rank = F.pmod(F.xxhash64("class", F.lit("probe")), F.lit(1 << 30))
    probes = classes.orderBy(rank).limit(PROBES).select("class", "label", "vector").toPandas()
    asked, names, labels = unit(probes.vector, size), probes["class"].to_numpy(), probes.label.to_numpy()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            y = unit(batch.vector, size)
            i, j = np.nonzero((asked @ y.T >= cosine) & (labels[:, None] == batch.label.to_numpy()) & (names[:, None] != batch["class"].to_numpy()))
            for part in np.array_split(np.arange(len(i)), len(i) // 10_000 + 1):
                yield pd.DataFrame({"needed": [cell_distance(asked[i[part]], y[j[part]], books).max(initial=0)]})

    true = classes.select("class", "label", "vector").mapInPandas(measure, "needed double")
    measured = true.agg(F.max("needed").alias("most")).first().most
    return min(farthest, MARGIN * max(needed, measured or 0.0) + ROUNDING)


def place_in_cells(classes: DataFrame, cosine: float) -> DataFrame:
    """`classes` with `cells`, the visited cells, the vector's own first, and the vector at length one as `packed` bytes."""
    totals = classes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    n, size = totals.n, totals.size or 1
    sample = classes.where(F.pmod(F.xxhash64("class", F.lit("codebook")), F.lit(n + 1)) < SAMPLE).select("vector").limit(2 * SAMPLE).toPandas()
    x, half = unit(sample.vector, size), (size + 1) // 2
    codewords = int(min(CODEWORDS, np.ceil(np.sqrt(n / CELL_SIZE)))) or 1
    books = [fit_codebook(part, codewords) if part.size else np.zeros((1, part.shape[1])) for part in (x[:, :half], x[:, half:])]
    reach = visiting_distance(classes, x, books, cosine) if n else 0.0

    @F.pandas_udf("struct<cells: array<int>, packed: binary>")
    def visit(vectors: pd.Series) -> pd.DataFrame:
        cells, packed = [], []
        for start in range(0, len(vectors), 1000):
            y = unit(vectors[start : start + 1000], size)
            cells += map(nearest_cells, beyond_border(y[:, :half], books[0]), beyond_border(y[:, half:], books[1]), [reach] * len(y))
            packed += [v.tobytes() for v in y]
        return pd.DataFrame({"cells": cells, "packed": packed})

    return classes.select("label", "class", "copies", visit("vector").alias("v")).select("label", "class", "copies", "v.cells", "v.packed")


def links_within_cells(placed: DataFrame, cosine: float) -> DataFrame:
    """(a, b, n): for a class `a` the vectors `n` that it is linked to in one group, and a class `b` of its component there."""
    visits = placed.select("label", "class", "copies", "packed", F.posexplode("cells").alias("rank", "cell"))
    sizes = visits.groupBy("label", "cell").agg(F.count_if(F.col("rank") == 0).alias("held"), F.count("*").alias("met")).where("held > 0 and met > 1")
    rows = F.ceil(F.col("held") / GROUP).cast("int")
    columns = F.ceil(F.col("met") / GROUP).cast("int")

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("class"), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    # Each visitor meets every part of the cell's own vectors, and each of those every part of the visitors.
    dealt = visits.join(sizes.select("label", "cell", rows.alias("rows"), columns.alias("columns")), ["label", "cell"])
    member = F.struct("class", "copies", "packed")
    guests = dealt.select("label", "cell", every("rows").alias("i"), own("columns").alias("j"), F.lit(False).alias("home"), member.alias("member"))
    hosts = dealt.where("rank = 0").select("label", "cell", own("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("home"), member.alias("member"))
    sides = {side: F.collect_list(F.when(F.col("home") == (side == "host"), F.col("member"))) for side in ("host", "guest")}
    groups = guests.unionAll(hosts).groupBy("label", "cell", "i", "j").agg(*(met.alias(side) for side, met in sides.items())).where("size(host) > 0 and size(guest) > 0")
    fields = [F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in sides for field in ("class", "copies", "packed")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for met in batch.itertuples(index=False):
                host, guest = (np.frombuffer(b"".join(side)).reshape(len(side), -1) for side in (met.host_packed, met.guest_packed))
                names = np.concatenate([met.host_class, met.guest_class])
                g, h = np.nonzero(guest @ host.T >= cosine)
                other = names[len(host) + g] != names[h]
                g, h = g[other], h[other]
                if not len(g):
                    continue
                root = spanning(len(names), [(g + len(host), h)])
                n = np.concatenate([np.zeros(len(host)), np.bincount(g, met.host_copies[h], len(guest))]).astype(np.int64)
                linked = np.unique(np.concatenate([g + len(host), h]))
                yield pd.DataFrame({"a": names[linked], "b": names[root[linked]], "n": n[linked]})

    return groups.select(*fields).mapInPandas(compare, "a long, b long, n long")


def embedding_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """Near copies among vectors of the same label: vec_id, n_links, component_id, kept.

    Links below `cosine` are never made; the share of the others that is found rests on a sample and
    was complete wherever it was measured.

    `n_links` counts the other vectors found with a cosine of at least
    `cosine`, `component_id` is the smallest id that links lead to, and `kept`
    marks the vector of that id.  Vectors that are null, all zero or hold null
    or non-finite components, and those without a label, link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    Vectors of different lengths are compared as if the shorter one ended in
    zeros.  Rows that share an id are kept as they are.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    valid = is_valid(F.col("vector")) & F.col("label").isNotNull()
    classes = rows.where(valid).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    placed = materialize(place_in_cells(classes, cosine), "vector-cells")
    links = materialize(links_within_cells(placed, cosine), "vector-links")

    roots = components(links.select("a", "b")).withColumnRenamed("node", "class")
    rooted = materialize(classes.select("class", "least").join(roots, "class", "left").select("class", "least", F.coalesce("root", "class").alias("root")), "vector-roots")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    named = rooted.join(names, "root").select("class", "component_id").join(counts, "class", "left")
    found = classes.join(named, "class").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    found = materialize(found, "vector-results")
    linked = rows.where(valid).join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
