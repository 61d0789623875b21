"""Log-probability of texts under context-tree weighting, beside a word-frequency baseline.

Each byte is coded as eight binary decisions.  A decision is estimated in every
context of up to DEPTH preceding bytes by a Krichevsky-Trofimov count, and the
estimates of all depths are mixed with the weights that context-tree weighting
gives them on the training texts.  No context is left out: the tree is worked
out in branches of contexts that end alike, and becomes a table with the
log-probability of every byte and context that the texts hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.llm.common import fold, materialize

#: Longest context in bytes.
DEPTH = 5
#: Depths up to this one are weighted on the driver (the alphabet bounds them), deeper ones in branches, about so many contexts at once.
TOP, BRANCHES = 2, 1 << 18
#: Contexts whose result every scoring task holds, and log2 of the places for them.  The results of all others are joined.
ROOM, PLACE_BITS = 1 << 20, 22
#: Words whose counts every scoring task holds, and entries that a task counts before passing them on.
FREQUENT, HELD = 50_000, 1 << 20
#: Bytes that are scored at once, and characters of the texts that are held as words at once (a longer text is held by itself).
PIECE, SLICE = 1 << 20, 1 << 21
END = b"\n"
MIX, FREE = np.uint64(0x9E3779B97F4A7C15), ~np.uint64(0)


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def contexts(words: list[bytes]) -> Iterator[np.ndarray]:
    """Each byte of the text with the DEPTH bytes before it, as one integer; the text's words are joined by blanks."""
    data = np.frombuffer(END * DEPTH + b" ".join(words) + END, np.uint8)
    for start in range(0, len(data) - DEPTH, PIECE):
        part = data[start : start + PIECE + DEPTH].astype(np.uint64)
        keys = np.zeros(len(part) - DEPTH, np.uint64)
        for k in range(DEPTH + 1):
            keys = keys << np.uint64(8) | part[k : len(part) - DEPTH + k]
        yield keys


def node_ids(keys: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The decision on bit 7 - `bit` of each key's last byte after `depth` bytes of context and the byte's first bits."""
    prefix = (keys & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - bit)
    return (keys & np.uint64((1 << 8 * (depth + 1)) - 256)) | prefix


def decided(keys: np.ndarray, bit: int) -> np.ndarray:
    return (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by eight."""
    lower = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - lower


@dataclass
class Level:
    """The decisions of one depth: sorted ids, the estimate of a 1, and the weight of stopping instead of going deeper."""

    ids: np.ndarray
    one: np.ndarray
    stop: np.ndarray

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the ids, and which of them exist."""
        place = np.searchsorted(self.ids, ids).clip(max=max(0, len(self.ids) - 1))
        return place, self.ids[place] == ids if len(self.ids) else np.zeros(len(ids), bool)


def by_depth(keys: np.ndarray, n: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """The counts `n` of bytes with their context, summed for contexts of each of these depths."""
    counted = []
    for depth in depths:
        found, back = np.unique(keys & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        counted.append((found, np.bincount(back, n, len(found))))
    return counted


class ContextTree:
    """Weighted contexts, from the counts of each depth: bytes with their context, and how often they occur.

    The counts start at depth `first`.  `deeper` has the decisions of the last
    depth and the log-probability of the blocks below them, if there are any;
    `blocks` has the same for the depth before `first`.
    """

    def __init__(self, counted: list[tuple[np.ndarray, np.ndarray]], first: int = 0, deeper: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels: list[Level] = []
        for depth, (keys, n) in enumerate(counted, first):
            ids = np.unique(np.concatenate([node_ids(keys, depth, bit) for bit in range(8)]))
            sides = np.zeros(2 * len(ids))
            for bit in range(8):
                sides += np.bincount(2 * ids.searchsorted(node_ids(keys, depth, bit)) + decided(keys, bit), n, 2 * len(ids))
            zeros, ones = sides[0::2], sides[1::2]
            own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)
            self.levels.append(Level(ids, (ones + 0.5) / (zeros + ones + 1), own))
        # From the longest contexts up, a block's probability is half the own estimate's and half the children's product.
        self.blocks = deeper
        for depth in range(first + len(counted) - 1, first - 1, -1):
            level = self.levels[depth - first]
            own, below = level.stop, np.full(len(level.ids), np.inf)
            if self.blocks:
                below[level.ids.searchsorted(self.blocks[0])] = self.blocks[1]
            leaf = np.isinf(below)
            with np.errstate(over="ignore"):
                level.stop = np.where(leaf, 1, 1 / (1 + np.exp(np.where(leaf, 0, below) - own)))
            block = np.where(leaf, own, np.logaddexp(own, np.where(leaf, 0, below)) - np.log(2))
            if depth:
                upper, back = np.unique(level.ids & np.uint64((1 << 8 * depth) - 256) | level.ids & np.uint64(255), return_inverse=True)
                self.blocks = upper, np.bincount(back, block, len(upper))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's last byte after the bytes before it."""
        total = np.zeros(len(keys))
        for bit in range(8):
            chance, found = np.full(len(keys), 0.5), []
            for depth, level in enumerate(self.levels):
                place, known = level.find(node_ids(keys, depth, bit))
                if not known.any():
                    break
                # An unseen context has no estimate of its own and takes over that of the next shorter one.
                chance = np.where(known, level.one[place], chance)
                found.append((chance, np.where(known, level.stop[place], 1)))
            for estimate, stop in reversed(found):
                chance = stop * estimate + (1 - stop) * chance
            total += np.log10(np.where(decided(keys, bit) == 1, chance, 1 - chance))
        return total


class Scorer:
    """Scores texts by the results of the most frequent contexts, and names the contexts that are not among them."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        self.known = keys, scores

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """The known contexts and their results, each at the first free place from its hash on."""
        keys, scores = self.known
        held, results = np.full(1 << PLACE_BITS, FREE), np.full(1 << PLACE_BITS, np.nan)
        place, left = self.place(keys), np.arange(len(keys))
        while len(left):
            free = left[held[place[left]] == FREE]
            held[place[free]] = keys[free]
            placed = held[place[left]] == keys[left]
            results[place[left[placed]]] = scores[left[placed]]
            left = left[~placed]
            place[left] = (place[left] + 1) % len(held)
        return held, results

    def place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * MIX >> np.uint64(64 - PLACE_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The result of each context; NaN for those that are not known."""
        held, results = self.places
        place = self.place(keys)
        found, left = results[place], np.flatnonzero(held[place] != keys)
        place = place[left]
        while len(left):
            going = held[place] != FREE
            found[left[~going]] = np.nan
            left, place = left[going], (place[going] + 1) % len(held)
            found[left] = results[place]
            going = held[place] != keys[left]
            left, place = left[going], place[going]
        return found

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log10 probability of each text (a list of words) without its unknown contexts, and these."""
        totals, parts, owners, size = np.zeros(len(texts)), [], [], 0
        rare = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]

        def add() -> None:
            keys, owner = np.concatenate(parts), np.repeat(owners, [len(p) for p in parts])
            found = self.find(keys)
            unknown = np.isnan(found)
            rare.append((owner[unknown], keys[unknown]))
            totals[:] += np.bincount(owner, np.where(unknown, 0, found), len(texts))

        for k, words in enumerate(texts):
            for keys in contexts(words):
                parts.append(keys)
                owners.append(k)
                size += len(keys)
                if size >= PIECE:
                    add()
                    parts, owners, size = [], [], 0
        if parts:
            add()
        owner, keys = (np.concatenate(x) for x in zip(*rare, strict=True))
        return totals, np.split(keys.astype(np.int64), owner.searchsorted(np.arange(1, len(texts))))


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(word, context, n, seen): how often each word and each byte with its context occurs; one of the two is null.

    `n` counts the texts that are marked as `training`, `seen` counts all.
    Words are counted in the training texts only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, keys, held = Counter(), [], 0

        def passed_on() -> Iterator[pd.DataFrame]:
            n = list(words.values())
            yield pd.DataFrame({"word": list(words), "context": None, "n": n, "seen": n}).astype({"word": object, "n": "int64", "seen": "int64"})
            found, back = np.unique(np.concatenate([k for k, _, _ in keys] or [np.zeros(0, np.uint64)]), return_inverse=True)
            seen = np.concatenate([seen for _, seen, _ in keys] or [np.zeros(0)])
            learned = np.concatenate([seen * training for _, seen, training in keys] or [np.zeros(0)])
            n, seen = (np.bincount(back, x, len(found)).astype(np.int64) for x in (learned, seen))
            yield pd.DataFrame({"word": None, "context": pd.array(found.astype(np.int64), "Int64"), "n": n, "seen": seen})

        for batch in batches:
            recent, size = {True: [], False: []}, 0
            for k, (text, training) in enumerate(zip(batch.text, batch.training, strict=True)):
                found = words_of(text)
                if training:
                    words.update(found)
                for part in contexts(found):
                    recent[bool(training)].append(part)
                    size += len(part)
                if size > 4 * PIECE or k == len(batch) - 1:
                    for kind, parts in recent.items():
                        if parts:
                            keys.append((*np.unique(np.concatenate(parts), return_counts=True), kind))
                            held += len(keys[-1][0])
                    recent, size = {True: [], False: []}, 0
                if held > 8 * HELD or len(words) > HELD:
                    yield from passed_on()
                    words, keys, held = Counter(), [], 0
        yield from passed_on()

    counted = texts.mapInPandas(count, "word binary, context long, n long, seen long")
    return counted.groupBy("word", "context").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def whole_branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows, which are sorted by `branch`, in larger tables that do not cut a branch."""
    held, size, enough = [], 0, BRANCHES
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            table = pd.concat(held, ignore_index=True)
            cut = int(table.branch.searchsorted(table.branch.iloc[-1]))
            if cut:
                yield table[:cut]
            held, size = [table[cut:]], len(table) - cut
            enough = max(BRANCHES, 2 * size)
    if size:
        yield pd.concat(held, ignore_index=True)


def score_contexts(grams: DataFrame) -> DataFrame:
    """(context, seen, score): log10 probability of each byte after its context, under the tree of all counts (context, n, seen).

    Contexts that end in the same TOP + 1 bytes are a branch of the tree, which
    is weighted by itself.  What the branches add up to weights the depths above.
    """
    branch = F.shiftright("context", 8).bitwiseAND(F.lit((1 << 8 * (TOP + 1)) - 1))
    branches = grams.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch")

    def tree_of(rows: pd.DataFrame) -> ContextTree:
        rows = rows[rows.n > 0]
        return ContextTree(by_depth(rows.context.to_numpy().astype(np.uint64), rows.n.to_numpy(), range(TOP + 1, DEPTH + 1)), TOP + 1)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_branches(batches):
            ids, block = tree_of(rows).blocks
            yield pd.DataFrame({"id": ids.astype(np.int64), "block": block})

    blocks = branches.mapInPandas(weigh, "id long, block double").groupBy("id").agg(F.sum("block").alias("block")).toArrow()
    short = F.col("context").bitwiseAND(F.lit((1 << 8 * (TOP + 1)) - 1)).alias("context")
    upper = grams.where("n > 0").groupBy(short).agg(F.sum("n").alias("n")).toArrow()
    counted = by_depth(upper["context"].to_numpy().astype(np.uint64), upper["n"].to_numpy(), range(TOP + 1))
    top = ContextTree(counted, deeper=(blocks["id"].to_numpy().astype(np.uint64), blocks["block"].to_numpy()))
    shared = grams.sparkSession.sparkContext.broadcast(top.levels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_branches(batches):
            tree = tree_of(rows)
            tree.levels = shared.value + tree.levels
            yield rows[["context", "seen"]].assign(score=tree.log10(rows.context.to_numpy().astype(np.uint64)))

    return branches.mapInPandas(score, "context long, seen long, score double")


def most_frequent(scores: DataFrame) -> Scorer:
    """A scorer that knows the most frequent contexts, as many as fit into ROOM."""
    size = F.floor(4 * F.log2("seen")).cast("int")
    least, room = 1 << 10, ROOM
    for r in scores.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        room -= r["n"]
        if room >= 0:
            least = r["size"]
    kept = scores.where(size >= least).select("context", "score").toArrow()
    return Scorer(kept["context"].to_numpy().astype(np.uint64), kept["score"].to_numpy())


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts whose texts have about SLICE characters."""
    for batch in batches:
        part = batch.text.str.len().fillna(0).cumsum() // SLICE
        yield from (rows for _, rows in batch.groupby(part.to_numpy()))


def text_likelihoods(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out: int = 2
) -> DataFrame:
    """Log10 probability of every whole text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows outside the held-out fold.  A text is its words in
    lower case and an end.  `base_score` is that of the smoothed word
    frequencies, `score` that of the context tree; `score / log10(2)` over the
    bytes is the code length per byte.  Null and empty texts have the end as
    their only token.  Rows are neither merged nor dropped.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    learned = fold("doc_id", folds) != held_out
    counts = materialize(corpus_counts(texts.select("text", learned.alias("training"))), "corpus-counts")
    words = counts.where("word is not null")
    ends = texts.where(learned).count()
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = sizes.n + ends, sizes.distinct + (ends > 0)
    frequent = {bytes(r.word): r.n for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").collect()}
    scores = materialize(score_contexts(counts.where("context is not null").select("context", "n", "seen")), "context-scores")
    logs = {w: float(np.log10(n + 1)) for w, n in frequent.items()}
    shared = docs.sparkSession.sparkContext.broadcast((most_frequent(scores), logs))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, logs = shared.value
        for batch in slices(batches):
            rows, texts = [], [words_of(t) for t in batch.text]
            for found in texts:
                rare = [w for w in found if w not in logs]
                part = sum(map(logs.__getitem__, filter(logs.__contains__, found)))
                rows.append((len(found) + 1, len(found) - len(rare), part, rare))
            table = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "rare"])
            table["known_score"], table["contexts"] = scorer.score(texts)
            yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True), table], axis=1)

    kind = dict(docs.select(F.col(id_col).alias("doc_id")).dtypes)["doc_id"]
    schema = f"row long, doc_id {kind}, n_tokens long, n_known long, logs double, known_score double, rare array<binary>, contexts array<long>"
    scored = materialize(texts.select(F.monotonically_increasing_id().alias("row"), "*").mapInPandas(score, schema), "scored-texts")

    met = scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word")
    of_rare = met.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    of_contexts = scored.select("row", F.explode("contexts").alias("context")).join(scores.select("context", "score"), "context")
    of_contexts = of_contexts.groupBy("row").agg(F.sum("score").alias("rare_score"))
    end_log = float(np.log10(ends + 1))
    each = float(np.log10(total + distinct + 1))
    return scored.join(of_rare, "row", "left").join(of_contexts, "row", "left").select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * each).alias("base_score"),
        (F.col("known_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
