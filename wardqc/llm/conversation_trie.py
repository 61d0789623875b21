"""Prefix trie of conversations that share their opening turns with a base conversation.

A rebuilt conversation is the head of its base followed by the rest of its own
turns.  Its texts are never put together.  A run of turns has a fingerprint, the
sum of turn hash times base to the power of the position, and the fingerprint of
a joined run follows from those of its parts.  Equal prefixes therefore meet by
a few numbers, and each keeps a reference to its last stored turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardqc.llm.common import fold, materialize

#: Prime moduli of the fingerprint's parts and the base of each; products stay below 2^63.
PARTS = ((2147483647, 1103515245), (2147483629, 1664525), (2147483587, 22695477))
#: Turns that a conversation takes from its base at most, and conversations that share a base.
HEAD, SHARING = 5, 100
#: Bits of the longest conversation's number of turns.
POSITION_BITS = 31
#: Leading characters that order the turns of equal number.
OPENING = 32

PRINTS = [f"f{i}" for i in range(len(PARTS))]
PARENTS = [f"p{i}" for i in range(len(PARTS))]
NODE = ["depth", *PRINTS]


def power(base: int, exponent: Column, modulus: int, bits: int = POSITION_BITS) -> Column:
    """`base` to a column's power, by repeated squaring."""
    squares = [pow(base, 1 << b, modulus) for b in range(bits)]
    chosen = [F.when(exponent.bitwiseAND(F.lit(1 << b)) != 0, F.lit(s)).otherwise(F.lit(1)).cast("long") for b, s in enumerate(squares)]
    return reduce(lambda a, b: a * b % modulus, chosen)


def running(rows: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """`rows` with running sums over each conversation.

    The rows of a conversation may lie in several blocks, which follow each
    other.  Each block is summed by itself; only conversations with more than
    one block need what came before, and those are fewer than the blocks.
    """
    within = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: F.sum(value).over(within) for name, value in sums.items()})
    totals = rows.groupBy("conv", "block").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv", "block", *(F.sum(name).over(earlier).alias(f"{name}_before") for name in sums))
    before = before.where(F.col(f"{next(iter(sums))}_before").isNotNull())
    joined = summed.join(before, ["conv", "block"], "left")
    return joined.select(*rows.columns, *((F.col(n) + F.coalesce(f"{n}_before", F.lit(0))).alias(n) for n in sums))


def hashed(rows: DataFrame, seed: int) -> DataFrame:
    """Rows with `ref`, the 128-bit reference of a turn's role and text."""
    return rows.withColumn("ref", F.struct(*(F.xxhash64(F.lit(seed + i), "role", "text").alias(c) for i, c in enumerate("ab"))))


def stored_turns(rows: DataFrame, seed: int) -> DataFrame:
    """(conv, pos, ref, chars, t0, t1, ...): the turns in order, without texts, as written to the shared folder."""
    order = [F.col("turn").asc_nulls_first(), "role", "opening", "ref"]
    brief = hashed(rows, seed).select(
        "conv", "turn", "role", F.left("text", F.lit(OPENING)).alias("opening"), "ref", F.char_length("text").cast("long").alias("chars")
    )
    blocks = brief.repartitionByRange("conv", *order).withColumn("block", F.spark_partition_id())
    blocks = materialize(blocks, "conversation-blocks")
    placed = running(blocks, [F.col("turn").asc_nulls_first(), *map(F.col, order[1:])], {"pos": F.lit(1)})
    terms = {f"t{i}": F.pmod(F.xxhash64("ref", F.lit(i)), F.lit(p)) for i, (p, _) in enumerate(PARTS)}
    return materialize(placed.select("conv", "block", "pos", "ref", "chars").withColumns(terms), "conversation-turns")


def raised(term: str, exponent: Column, part: int) -> Column:
    modulus, base = PARTS[part]
    return F.col(term) * power(base, exponent, modulus) % modulus


def heads(turns: DataFrame) -> DataFrame:
    """(base, opening): for each conversation its first HEAD turns with the fingerprint and length up to each."""
    upto = Window.partitionBy("conv").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"f{i}": F.sum(raised(f"t{i}", F.col("pos"), i)).over(upto) % p for i, (p, _) in enumerate(PARTS)}
    first = turns.where((F.col("pos") <= HEAD) & (F.col("conv") % SHARING == 0)).withColumns({**sums, "upto": F.sum("chars").over(upto)})
    return first.groupBy(F.col("conv").alias("base")).agg(F.array_sort(F.collect_list(F.struct("pos", *PRINTS, "upto", "chars", "ref"))).alias("opening"))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each rebuilt conversation and depth, the root included.

    Columns: conv, depth, the fingerprints of the prefix and of its parent, ref
    (the last turn), left (characters from the last turn to the end) and length.
    """
    own_start = fold("conv", HEAD + 1)
    rest = turns.withColumn("start", own_start).where(F.col("pos") > F.col("start"))
    rest = rest.withColumns({f"own{i}": raised(f"t{i}", F.col("pos") - F.col("start"), i) for i in range(len(PARTS))})
    rest = running(rest, [F.col("pos")], {"upto": F.col("chars"), **{f"sum{i}": F.col(f"own{i}") for i in range(len(PARTS))}})

    after = F.col("pos") > own_start
    sizes = turns.groupBy("conv").agg(F.count_if(after).alias("own"), F.sum(F.when(after, F.col("chars")).otherwise(0)).alias("own_chars"))
    sizes = sizes.withColumn("base", F.col("conv") - F.col("conv") % SHARING).join(heads(turns), "base", "left")
    opening = F.slice(F.coalesce("opening", F.array().cast("array<struct<pos:bigint,f0:bigint,f1:bigint,f2:bigint,upto:bigint,chars:bigint,ref:struct<a:bigint,b:bigint>>>")), F.lit(1), own_start.cast("int"))
    sizes = sizes.withColumn("opening", opening).withColumn("head", F.size("opening").cast("long")).withColumn("last", F.try_element_at("opening", F.lit(-1)))
    head_chars = F.coalesce("last.upto", F.lit(0))
    sizes = sizes.select("conv", "opening", "head", *(F.coalesce(f"last.{f}", F.lit(0)).alias(f"h{i}") for i, f in enumerate(PRINTS)),
                         head_chars.alias("head_chars"), (head_chars + F.col("own_chars")).alias("total"), (F.col("head") + F.col("own")).alias("length"))
    sizes = materialize(sizes, "conversation-heads")

    zero = F.lit(0).cast("long")
    root = sizes.select("conv", zero.alias("depth"), *(zero.alias(f) for f in (*PRINTS, *PARENTS)),
                        F.lit(None).cast("struct<a:bigint,b:bigint>").alias("ref"), F.col("total").alias("left"), "length")
    taken = sizes.select("conv", "opening", "total", "length", F.explode("opening").alias("turn")).withColumn(
        "above", F.when(F.col("turn.pos") > 1, F.try_element_at("opening", F.greatest(F.col("turn.pos") - 1, F.lit(1)).cast("int")))
    )
    taken = taken.select("conv", F.col("turn.pos").alias("depth"), *(F.col(f"turn.{f}").alias(f) for f in PRINTS),
                         *(F.coalesce(f"above.{f}", zero).alias(p) for f, p in zip(PRINTS, PARENTS, strict=True)),
                         "turn.ref", (F.col("total") - F.col("turn.upto") + F.col("turn.chars")).alias("left"), "length")

    def joined(i: int, total: Column) -> Column:
        modulus, base = PARTS[i]
        return (F.col(f"h{i}") + power(base, F.col("head"), modulus, HEAD.bit_length()) * (total % modulus) % modulus) % modulus

    own = rest.join(sizes.drop("opening"), "conv").select(
        "conv", (F.col("head") + F.col("pos") - F.col("start")).alias("depth"),
        *(joined(i, F.col(f"sum{i}")).alias(f) for i, f in enumerate(PRINTS)),
        *(joined(i, F.col(f"sum{i}") - F.col(f"own{i}")).alias(p) for i, p in enumerate(PARENTS)),
        "ref", (F.col("total") - F.col("head_chars") - F.col("upto") + F.col("chars")).alias("left"), "length",
    )
    return root.unionAll(taken).unionAll(own)


def are_equal(prefix: DataFrame, turns: DataFrame, rows: DataFrame, seed: int) -> bool:
    """Whether all prefixes of a group are truly equal: same parent, same last turn, and one text for each reference."""
    groups = prefix.groupBy(*NODE).agg(
        *(F.min(c).alias(f"{c}_min") for c in (*PARENTS, "ref")), *(F.max(c).alias(f"{c}_max") for c in (*PARENTS, "ref"))
    )
    mixed = reduce(lambda a, b: a | b, (~F.col(f"{c}_min").eqNullSafe(F.col(f"{c}_max")) for c in (*PARENTS, "ref")))
    if not groups.where(mixed).isEmpty():
        return False
    shared = turns.groupBy("ref").agg(F.count("*").alias("n")).where("n > 1").select("ref")
    texts = hashed(rows, seed).join(shared, "ref", "left_semi").groupBy("ref")
    said = F.struct("role", "text")
    return texts.agg(F.min(said).alias("first"), F.max(said).alias("last")).where("first <> last").isEmpty()


def digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of `ends`, in order and joined by commas.

    The ids are first joined to pieces in parallel, so that a node where very many
    conversations end passes through one task as a few long strings, never held at once.
    """
    schema = "depth long, f0 long, f1 long, f2 long"

    def to_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grouped = batch.assign(ids=batch.conv.astype(str)).groupby(NODE, sort=False)
            yield grouped.agg(first=("conv", "first"), ids=("ids", ",".join)).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            found = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append([*node, state.hexdigest()])
                node, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([[*node, state.hexdigest()]], columns=[*NODE, "ends_sha256"])

    ranges = ends.repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv")
    pieces = ranges.mapInPandas(to_pieces, f"{schema}, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(digest, f"{schema}, ends_sha256 string")


def conversation_trie(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The nodes of the prefix trie of all rebuilt conversations.

    Conversation c takes its first h turns from conversation c - c % 100, h
    being the CRC-32 of c modulo 6, and the others from its own turns after the
    first h.  Returns for each distinct prefix: conv_id (the smallest
    conversation that starts with it), depth (its turns), parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (characters that its subtree
    would store again without the trie) and ends_sha256 (of the ids of the
    conversations that are no longer than it).

    Turns follow their number, null first; turns of equal number follow role,
    opening characters and hash of the text.  Repeated rows are turns of their own.  A null role or
    text is an empty one, and rows without an id are left out.  Texts of any
    length count as a whole.  Other columns are ignored, whatever their names.
    An empty table gives an empty result.
    """
    rows = conversations.select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    ).where("conv is not null")
    for seed in count(0, 2):  # other hashes, should two different prefixes ever share theirs
        turns = stored_turns(rows, seed)
        prefix = materialize(prefixes(turns), "conversation-prefixes")
        if are_equal(prefix, turns, rows, seed):
            break

    # Each node belongs to its smallest conversation, whose nodes form one path down to its end.
    nodes = prefix.groupBy(*NODE).agg(F.min(F.struct("conv", "left")).alias("least"), F.max("length").alias("deepest"))
    paths = nodes.groupBy(F.col("least.conv").alias("conv")).agg(
        F.min(F.struct("depth", "least.left")).alias("top"), F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf")
    )
    # What a path stores once, from this depth on; nothing for a conversation that is never the smallest.
    once = F.when(F.col("depth") < F.col("top.depth"), F.col("top.left")).when(F.col("top").isNotNull(), F.col("left")).otherwise(F.lit(0))
    member = prefix.join(materialize(paths, "conversation-paths"), "conv", "left").select(
        "conv", *NODE, *PARENTS, "top", F.coalesce("leaf", F.lit(0)).alias("leaf"),
        (F.col("left") - once).alias("saved"),
    )
    nodes = member.groupBy(*NODE).agg(
        F.min(F.struct("conv", "top.depth")).alias("least"), F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), *(F.min(p).alias(p) for p in PARENTS),
    )
    nodes = materialize(nodes.select("*", F.col("least.conv").alias("conv_id"), F.col("least.depth").alias("top")).drop("least"), "trie-nodes")

    above = [(F.col("depth") - 1).alias("depth"), *(F.col(p).alias(f) for p, f in zip(PARENTS, PRINTS, strict=True))]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    branches = nodes.where("depth > 0 and depth = top").select("conv_id", *above)
    parents = branches.join(nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE)
    parents = materialize(parents.select("conv_id", (F.col("depth") + 1).alias("depth"), "parent_conv_id"), "trie-parents")
    ends = digests(prefix.where("depth = length").select(*NODE, "conv"))
    return (
        nodes.join(children, NODE, "left").join(ends, NODE, "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
            "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
