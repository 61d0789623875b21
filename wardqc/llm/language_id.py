"""Language of a text: known words first, then ever shorter character n-grams.

Each known word adds its log frequency in every language.  An unseen word is
cut from the left into the longest n-grams that are known, and those add theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardqc.llm.common import fold, materialize, training_sample

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Training texts of each language, and the words and n-grams that each language contributes.
PER_LANGUAGE, ENTRIES = 2000, 20_000
#: Longest n-gram and longest word that is kept as a whole.
LONGEST, LONGEST_WORD = 5, 32
#: Unseen words that a worker remembers.
HELD = 1 << 18


def words_in(text: str | None) -> list[str]:
    """The words of a text in lower case; signs that only stand for numbers are none."""
    return [w for w in WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


@dataclass
class LanguageModel:
    """For each known entry its log frequency in each language; words are marked by blanks around them."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray


class Lookup(dict):
    """The model's rows for each word: its own, or those of the n-grams that an unseen one falls into."""

    def __init__(self, model: LanguageModel):
        self.known = {entry[1:-1]: (row,) for entry, row in model.rows.items() if entry[0] == " "}
        super().__init__(self.known)
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        rows, found, place, whole = self.model.rows, [], 0, f"<{word}>"
        while place < len(whole):
            for n in range(LONGEST, 0, -1):
                row = rows.get(whole[place : place + n])
                if row is not None:
                    found.append(row)
                    break
            place += n
        if len(word) <= LONGEST_WORD:
            if len(self) >= len(self.known) + HELD:
                self.clear()
                self.update(self.known)
            self[word] = tuple(found)
        return tuple(found)

    def total(self, words: list[str]) -> np.ndarray:
        """Log frequencies of all words in each language, summed."""
        found = np.zeros(len(self.model.languages))
        for start in range(0, len(words), HELD):
            rows = chain.from_iterable(map(self.__getitem__, words[start : start + HELD]))
            found += self.model.scores[np.fromiter(rows, np.int64)].sum(0)
        return found


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id") -> LanguageModel:
    """Word and n-gram frequencies of each language in a bounded sample of labelled texts."""
    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sample = training_sample(rows.where("text is not null"), "lang", "key", PER_LANGUAGE).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                words, grams = Counter(), Counter()
                for text in texts:
                    words.update(words_in(text))
                for word, n in words.items():
                    whole = f"<{word}>"
                    for size in range(1, LONGEST + 1):
                        for place in range(len(whole) - size + 1):
                            grams[whole[place : place + size]] += n
                words = {f" {w} ": n for w, n in words.items() if len(w) <= LONGEST_WORD}
                for kind, found in ((0, words), (1, grams)):
                    yield pd.DataFrame({"entry": list(found), "kind": kind, "lang": lang, "n": list(found.values())}).astype({"entry": object})

    counted = sample.mapInPandas(count, "entry string, kind int, lang string, n long").groupBy("kind", "entry", "lang").agg(F.sum("n").alias("n"))
    # Each language has its own share of the entries, however few texts it has.
    place = F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "entry"))
    ranked = materialize(counted.withColumn("place", place), "language-entries")
    by = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
    kept = ranked.groupBy("kind", "entry").agg(by, F.min("place").alias("place")).where(F.col("place") <= ENTRIES).orderBy("kind", "entry").collect()
    languages = sorted({lang for r in kept for lang in r["by"]})
    # Frequencies are relative to the language's entries of the same kind, with half an occurrence for unseen ones.
    counts = np.array([[r["by"].get(lang, 0) + 0.5 for lang in languages] for r in kept]).reshape(len(kept), len(languages))
    kinds = np.array([r["kind"] for r in kept])
    for kind in (0, 1):
        counts[kinds == kind] /= counts[kinds == kind].sum(0)
    return LanguageModel(languages, {r["entry"]: k for k, r in enumerate(kept)}, np.log(counts))


def language_column(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Struct of `lang_pred` and `score`, the language's probability among the learned ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Lookup(shared.value)

        def one(text: str | None) -> tuple[str, float]:
            words = words_in(text)
            if not words or not shared.value.languages:
                return UNKNOWN, 0.0
            total = known.total(words)
            best = int(total.argmax())
            return shared.value.languages[best], float(1 / np.exp(total - total[best]).sum())

        for part in parts:
            yield pd.DataFrame([one(t) for t in part], columns=["lang_pred", "score"]).astype({"score": float})

    return predict(F.col(text_col).cast("string"))


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", folds: int = 3, held_out: int = 1
) -> DataFrame:
    """Language of every whole text: doc_id, held_out, lang_pred, score.

    Learns from rows with a language outside the held-out fold.  Null texts and
    texts without a letter are `und` with score 0, as is every text when
    nothing could be learned.  Equal scores go to the first language in
    alphabetical order.  Rows are neither merged nor dropped.
    """
    model = train(docs.where(fold(id_col, folds) != held_out), text_col, lang_col, id_col)
    result = docs.select(F.col(id_col).alias("doc_id"), language_column(docs, model, text_col).alias("p"))
    return result.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "p.lang_pred", "p.score")
