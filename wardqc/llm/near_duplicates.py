"""Near-duplicate documents by SimHash and a binary-trie self-join.

A document's fingerprint has 64 bits; near copies differ in few of them.  Two
fingerprints within `max_bits` agree on at least two of `max_bits + 2` blocks
of bits, so only fingerprints equal on a pair of blocks meet.  Within such a
cell the fingerprints form a binary trie that is joined with itself: pairs of
nodes descend together, carry the number of bits in which they differ, and are
dropped once it exceeds `max_bits`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.llm.common import components, materialize

BITS = 64
SEED = 42
#: Fingerprints that one cell takes from each side; larger groups become several cells.
CELL = 2048
#: Node pairs that are expanded at once.
FRONTIER = 1 << 20


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than `shingle` words is one shingle; without words (or
    null) its fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    stops = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[:n].tolist(), stops.tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, n // 100_000 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(doc_id, fp): each row's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhashes(F.col(text_col).cast("string")).alias("fp"))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of all pairs of the `max_bits + 2` blocks, as signed 64-bit integers."""
    blocks = max_bits + 2
    masks = []
    for pair in combinations(range(blocks), 2):
        mask = sum(1 << b for b in range(BITS) if b * blocks // BITS in pair)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def trie_links(keys: np.ndarray, bounds: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within `max_bits`, from self-joins of sorted runs of distinct keys.

    `keys[bounds[k]:bounds[k + 1]]` is one trie; a node is a range of positions
    whose keys share their leading bits.  Work is depth first in slices, which
    bounds memory by FRONTIER and not by the number of pairs.
    """
    lo, hi = bounds[:-1], bounds[1:]
    many = hi - lo > 1
    roots = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int64)])
    ones = [np.concatenate([[0], np.cumsum((keys >> np.uint64(b)) & np.uint64(1), dtype=np.int64)]) for b in range(BITS)]
    stack = [(BITS - 1, roots)]
    while stack:
        level, pairs = stack.pop()
        if not pairs.shape[1]:
            continue
        if level < 0:
            yield pairs[0], pairs[2]
            continue
        if pairs.shape[1] > FRONTIER:
            stack += [(level, part) for part in np.array_split(pairs, pairs.shape[1] // FRONTIER + 1, axis=1)]
            continue
        a0, a1, b0, b1, differ = pairs
        count = ones[level]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        other = a0 != b0
        below = [
            np.stack([a0, am, b0, bm, differ]),
            np.stack([am, a1, bm, b1, differ]),
            np.stack([a0, am, bm, b1, differ + 1]),
            np.stack([am, a1, b0, bm, differ + 1])[:, other],
        ]
        found = np.concatenate(below, axis=1)
        live = (found[0] < found[1]) & (found[2] < found[3]) & (found[4] <= max_bits)
        live &= (found[0] != found[2]) | (found[1] - found[0] > 1)
        stack.append((level - 1, found[:, live]))


def spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n positions the least position of its component."""
    label = np.arange(n)
    for a, b in pairs:
        while len(a):
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], least)
            np.minimum.at(label, label[b], least)
            while not np.array_equal(label[label], label):
                label = label[label]
            open_ = label[a] != label[b]
            a, b = a[open_], b[open_]
    return label


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within `max_bits` of each other.

    `distinct` has one row for each fingerprint `fp`.  A cell gives the links
    that connect its components, not all pairs.  A group of more than CELL
    fingerprints is split into chunks, and each pair of chunks is a cell.
    """
    masks = block_masks(max_bits)
    key = F.explode(F.array(*(F.struct(F.lit(i).alias("m"), F.col("fp").bitwiseAND(F.lit(x)).alias("k")) for i, x in enumerate(masks))))
    keyed = distinct.select("fp", key.alias("g")).select("fp", "g.m", "g.k")
    size = keyed.groupBy("m", "k").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: F.struct(F.least(F.col("own"), j).alias("i"), F.greatest(F.col("own"), j).alias("j")))
    dealt = (
        keyed.join(size, ["m", "k"]).withColumn("chunks", chunks).withColumn("own", own)
        .select("fp", "m", "k", F.explode(cells).alias("c")).select("fp", "m", "k", "c.i", "c.j")
    )
    gathered = dealt.groupBy("m", "k", "i", "j").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    def join_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.fromiter(map(len, batch.fps), np.int64, len(batch))
            if not len(sizes):
                continue
            fps = np.concatenate(batch.fps.to_list()).astype(np.int64).view(np.uint64)
            order = np.lexsort((fps, np.repeat(np.arange(len(sizes)), sizes)))
            fps = fps[order]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            label = spanning(len(fps), trie_links(fps, bounds, max_bits))
            linked = np.flatnonzero(label != np.arange(len(fps)))
            signed = fps.view(np.int64)
            yield pd.DataFrame({"a": signed[linked], "b": signed[label[linked]]}).drop_duplicates()

    return gathered.select("fps").mapInPandas(join_cells, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Groups of documents whose fingerprints are joined by steps of at most `max_bits` bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id of its group.  Null and empty texts
    have fingerprint 0 and are copies of each other.  Rows that repeat an id
    are repeated in the result; a null id never names a group unless all ids of
    the group are null.  An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    placed = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(placed, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    rooted = materialize(rooted, "rooted-fingerprints")
    named = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "groups")
    classes = materialize(rooted.join(named, "root").select("fp", "component_id"), "classes")
    text = F.lower(F.lpad(F.hex("fp"), BITS // 4, "0"))
    return prints.join(classes, "fp").select("doc_id", text.alias("fingerprint"), "component_id")
