"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton on folded text.

Folding writes look-alike letters of other scripts and digits or signs that
stand for letters as plain letters.  The lexicon (word beginnings and whole
words with weights) is learned from labelled texts; phrases that use a listed
word harmlessly cancel it.  The summed weight, set against the text's length,
gives the score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.llm.common import fold, training_sample

#: Cyrillic and Greek letters that look like Latin ones, and the letters they stand for.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁգһӏαβεικνορτυχ", "abekmhopctyxijsdghlabeiknoptux", strict=True))
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases around words that can be insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "pathetic fallacy", "pond scum")
#: Labelled texts of each label that training uses.
PER_LABEL = 3000
#: Lengths of word beginnings that may enter the lexicon, and the longest whole word.
STEMS, LONGEST = range(4, 8), 24


class Folding(dict):
    """Translation table that is filled as characters occur: letters are kept, the rest becomes a blank."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        c = LOOKALIKES.get(c) or SUBSTITUTES.get(c) or (c if c.isalpha() else " ")
        self[code] = c
        return c


FOLDING = Folding()


def folded(text: str | None) -> str:
    return f" {(text or '').lower().translate(FOLDING)} "


def entries(word: str) -> Iterator[str]:
    """The lexicon entries that match a word: its beginnings, and the word with its end."""
    for n in STEMS:
        if len(word) > n:
            yield f" {word[:n]}"
    if len(word) <= LONGEST:
        yield f" {word} "


class Lexicon:
    """Weighted entries and exceptions in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in exceptions:
            self.automaton.add_word(folded(phrase), (len(folded(phrase)), None))
        self.automaton.make_automaton()

    def measure(self, text: str | None) -> tuple[float, int]:
        """Summed weight of the listed words, each at its heaviest entry, and the text's number of words."""
        whole = folded(text)
        best, harmless = defaultdict(float), []
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(whole):
                start = end - length + 1
                if weight is None:
                    harmless.append((start, end))
                else:
                    best[start] = max(best[start], weight)
        for start, end in harmless:
            for place in [p for p in best if start <= p < end]:
                del best[place]
        return sum(best.values()), len(whole.split())


def learn_weights(sample: DataFrame) -> dict[str, float]:
    """Log-odds of the entries that are clearly more frequent in toxic texts than in others."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("toxic").text:
                seen = Counter()
                for text in texts:
                    seen.update({e for w in set(folded(text).split()) for e in entries(w)})
                yield pd.DataFrame({"entry": list(seen), "toxic": int(label), "n": list(seen.values())})

    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    counted = sample.select("text", "toxic").mapInPandas(count, "entry string, toxic int, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("in_toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("in_other"),
    )
    weight = F.log((F.col("in_toxic") + 0.5) / (bad + 1)) - F.log((F.col("in_other") + 0.5) / (good + 1))
    # An entry counts if it is seen in at least five toxic texts and ten times as often there as elsewhere.
    clear = counted.withColumn("weight", weight).where((F.col("in_toxic") >= 5) & (F.col("weight") > float(np.log(10))))
    return {r.entry: r.weight for r in clear.collect()}


def scores(weight: np.ndarray, words: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Logistic score of the weight for the text's length; `curve` has a constant, a slope and the part of length."""
    x = np.stack([np.ones(len(weight)), np.log1p(weight), -np.log1p(words) * (weight > 0)], axis=1)
    return 1 / (1 + np.exp(-(x @ curve)))


def fit_curve(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Logistic regression of the label by gradient steps; weight never lowers and length never raises a score."""
    curve, share = np.array([-2.0, 1.0, 0.1]), share / share.sum()
    x = np.stack([np.ones(len(weight)), np.log1p(weight), -np.log1p(words) * (weight > 0)], axis=1)
    for _ in range(3000):
        curve = curve - 0.5 * ((scores(weight, words, curve) - toxic) * share) @ x
        curve[1], curve[2] = max(curve[1], 0.1), max(curve[2], 0.0)
    return curve


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    folds: int = 3, held_out: int = 1, exceptions: Iterable[str] = EXCEPTIONS, threshold: float = 0.7,
) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score (0 to 1), predicted (0 or 1).

    Learns from labelled rows outside the held-out fold only.  Null and empty
    texts match nothing and get the score of a clean text.  Null labels are
    ignored; without usable labels every score is that of a clean text.  Rows
    are neither merged nor dropped.
    """
    known = labels.where(fold(id_col, folds) != held_out).select(F.col(id_col).alias("known_id"), F.col(label_col).cast("int").alias("toxic"))
    known = training_sample(known.where("toxic in (0, 1)"), "toxic", "known_id", PER_LABEL)
    texts = docs.select(F.col(id_col).alias("known_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(known), "known_id").select("text", "toxic", "weight")
    weights, phrases = learn_weights(sample), tuple(exceptions)
    shared = docs.sparkSession.sparkContext.broadcast((weights, phrases))

    @F.pandas_udf("weight double, words long")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(*shared.value)
        for part in parts:
            yield pd.DataFrame([lexicon.measure(t) for t in part], columns=["weight", "words"]).astype({"weight": float, "words": "int64"})

    rows = sample.select(measure("text").alias("m"), "toxic", "weight").collect()
    measured = [np.array(c, float) for c in zip(*((r.m.weight, r.m.words, r.toxic, r.weight) for r in rows), strict=True)]
    curve = fit_curve(*measured) if rows else np.array([-2.0, 1.0, 0.0])

    @F.pandas_udf("double")
    def score(found: pd.DataFrame) -> pd.Series:
        return pd.Series(scores(found.weight.to_numpy(), found.words.to_numpy(), curve))

    measured = docs.select(F.col(id_col).alias("doc_id"), measure(F.col(text_col).cast("string")).alias("m"))
    result = measured.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score("m").alias("score"))
    return result.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
