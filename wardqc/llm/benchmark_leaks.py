"""Benchmark passages inside documents, by SimHash of item-sized windows.

Every benchmark item is looked for in windows of its own length.  Windows and
items get a SimHash of their word shingles; an index over blocks of its bits
returns every pair within RADIUS bits, and the exact similarity of the two
shingle bags decides.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardqc.llm.common import materialize

#: Words in a shingle.
SHINGLE = 5
#: Bits by which the fingerprints of a window and an item may differ.  Bags of 0.8 similarity differ
#: in ten of 64 bits on average; 20 lies more than three standard deviations above.
RADIUS = 20
#: Blocks of the index.  RADIUS bits over so many blocks leave one block with at most one differing bit.
BLOCKS = 11
#: Item shingles that are broadcast at once; larger benchmarks are searched in several passes.
BROADCAST_SHINGLES = 1 << 19


def words(text: Column) -> Column:
    """The words of a text (runs of letters and digits) in lower case."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), F.array().cast("array<string>"))


def shingle_at(words: Column | str, place: Column) -> Column:
    """Hash of the SHINGLE words from a place on."""
    return F.xxhash64(*(F.get(words, place + k) for k in range(SHINGLE)))


def shingle_hashes(words: str) -> Column:
    """Hashes of all shingles of an array of at least SHINGLE words."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: shingle_at(words, i))


def simhash(hashes: str) -> Column:
    """64-bit SimHash of an array of hashes: a bit is set if it is set in over half of them."""
    ones = f"aggregate({hashes}, 0, (n, x) -> n + cast(shiftrightunsigned(x, b) & 1 as int))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (s, b) -> s | if(2 * {ones} > size({hashes}), shiftleft(1L, b), 0L))")


def blocks(fingerprint: str, slack: bool) -> Column:
    """(block, value) of each block of bits; with `slack` also every value that differs in one bit."""
    found = []
    for k in range(BLOCKS):
        low, high = 64 * k // BLOCKS, 64 * (k + 1) // BLOCKS
        value = F.expr(f"shiftrightunsigned({fingerprint}, {low}) & {(1 << (high - low)) - 1}L")
        values = [value, *(value.bitwiseXOR(F.lit(1 << b)) for b in range(high - low))] if slack else [value]
        found += [F.struct(F.lit(k).alias("block"), v.alias("value")) for v in values]
    return F.array(*found)


def bag_similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays of hashes; a shingle weighs as often as it occurs."""
    count = "size(filter({0}, y -> y = x))"
    shared = f"aggregate(array_distinct({b}), 0, (n, x) -> n + least({count.format(a)}, {count.format(b)}))"
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def aligned_windows(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, length, words) of every item-sized window that an item's shingles line up with.

    `docs` and `items` hold arrays of words.  A window that shares no shingle
    with any item has similarity 0, so only places around shared shingles need
    a fingerprint.  Words that were added or left out make the shingles of one
    passage line up with different starts; the best window can lie between them, so
    all starts in between are taken too.  Near a text's ends the window is moved
    inside; a text shorter than the item is one window.
    """
    seeds = items.select("words", F.size("words").alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE)).alias("offset"))
    seeds = seeds.select("length", "offset", shingle_at("words", F.col("offset")).alias("hash")).distinct()
    passes = max(1, -(-seeds.count() // BROADCAST_SHINGLES))
    places = docs.select("doc_id", "words", F.posexplode("words").alias("place", "word"))
    places = places.where(F.col("place") + SHINGLE <= F.size("words")).select("doc_id", "words", "place", shingle_at("words", F.col("place")).alias("hash"))
    last = F.greatest(F.size("words") - F.col("length"), F.lit(0))
    start = F.least(F.greatest(F.col("place") - F.col("offset"), F.lit(0)), last)
    # So many words can be added or left out while the similarity is still reached.
    shift = F.ceil(F.col("length") * (1 - similarity)).cast("int")
    parts = []
    for k in range(passes):
        found = places.join(F.broadcast(seeds.where(F.pmod("hash", F.lit(passes)) == k)), "hash")
        parts.append(found.select("doc_id", "length", start.alias("start"), F.slice("words", start + 1, F.col("length") + shift).alias("words")))
    aligned = reduce(DataFrame.unionAll, parts).distinct()
    following = F.lead("start").over(Window.partitionBy("doc_id", "length").orderBy("start"))
    gap = F.col("gap")
    between = F.sequence(F.lit(0), F.when((gap > 0) & (gap <= shift), gap - 1).otherwise(0))
    moved = aligned.withColumn("gap", following - F.col("start")).select("doc_id", "length", "words", F.explode(between).alias("step"))
    return moved.select("doc_id", "length", F.slice("words", F.col("step") + 1, F.col("length")).alias("words"))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity of the best window.

    One row for each pair of a document and an item whose similarity reaches
    `similarity`; clean documents have no row.  Null and empty texts hold
    nothing.  Items with fewer than five words are too short to be told from
    chance and match nothing.  Rows that share an id, null included, count as
    one document.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col).cast("string")).alias("words"))
    items = materialize(items.where(F.size("words") >= SHINGLE), "benchmark-items")
    texts = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col).cast("string")).alias("words"))
    windows = materialize(aligned_windows(texts, items, similarity), "windows")

    distinct = windows.where(F.size("words") >= SHINGLE).select("length", "words").distinct()
    distinct = distinct.withColumn("shingles", shingle_hashes("words")).withColumn("fp", simhash("shingles"))
    held = distinct.select("*", F.explode(blocks("fp", slack=False)).alias("at")).select("length", "words", "shingles", "fp", "at.*")
    wanted = items.select("item_id", F.size("words").alias("length"), shingle_hashes("words").alias("item")).withColumn("item_fp", simhash("item"))
    wanted = wanted.select("*", F.explode(blocks("item_fp", slack=True)).alias("at")).select("item_id", "length", "item", "item_fp", "at.*")
    near = (
        held.join(wanted, ["length", "block", "value"])
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
        .select("length", "words", "shingles", "item_id", "item").distinct()
    )
    sure = near.withColumn("similarity", bag_similarity("shingles", "item")).where(F.col("similarity") >= similarity)
    leaks = windows.join(sure.select("length", "words", "item_id", "similarity"), ["length", "words"])
    return leaks.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
