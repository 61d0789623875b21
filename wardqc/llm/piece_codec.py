"""SentencePiece encoding and decoding, many words at a time in numpy.

Texts fall into words that start with their blanks.  Distinct words of equal
length advance together: hashes of joined neighbours are looked up among the
sorted hashes of the pieces, the best-scored join of each word is made, and so
on until none is left.  This gives the ids of the `sentencepiece` library for
byte-pair models, whose scores are an order of joins and not to be summed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
BASE = np.uint64(0x100000001B3)
#: Distinct words that a worker remembers, longest of them, characters that are searched at once, and texts of a step.
HELD, LONGEST_WORD, TABLE, ROWS = 1 << 19, 64, 1 << 20, 1000


class PieceCodec:
    """Encoder and decoder for a SentencePiece model with byte pieces."""

    def __init__(self, model: bytes):
        spec = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(spec.get_piece_size())
        self.byte_ids = [spec.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if spec.is_control(i) or spec.is_unknown(i) or spec.is_unused(i)} | set(self.byte_ids)
        plain = {spec.id_to_piece(i): i for i in ids if i not in special}
        self.longest = max(map(len, plain))
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(self.longest, BASE)]))
        self.bytes_of = [b"" if i in special else spec.id_to_piece(i).encode() for i in ids]
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        hashes = np.array([self.hash_of(p) for p in plain], np.uint64)
        order = hashes.argsort()
        self.keys, self.ids = hashes[order], np.array(list(plain.values()))[order]
        self.scores = np.array([spec.get_score(i) for i in ids])
        #: Neighbouring characters inside pieces.  No piece crosses any other two, so words can be cut there.
        self.joined = {p[k : k + 2] for p in plain for k in range(len(p) - 1)}
        self.words: dict[str, tuple[int, ...]] = {}

    @staticmethod
    def hash_of(piece: str) -> int:
        total = 0
        for c in piece:
            total = (total * int(BASE) + ord(c) + 1) % (1 << 64)
        return total

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of hashes; -1 where there is none."""
        place = self.keys.searchsorted(hashes).clip(max=len(self.keys) - 1)
        return np.where(self.keys[place] == hashes, self.ids[place], -1)

    def joins(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of joining each part with the next one along the last axis; minus infinity where that is no piece."""
        ids = self.find(hashes[..., :-1] * self.powers[np.minimum(sizes[..., 1:], self.longest)] + hashes[..., 1:])
        fits = (ids >= 0) & (sizes[..., :-1] + sizes[..., 1:] <= self.longest)
        return np.where(fits, self.scores[ids], -np.inf)

    def search(self, words: list[str]) -> list[tuple[int, ...]]:
        """The pieces of words of equal length."""
        found: list[tuple[int, ...]] = [()] * len(words)
        text = "".join(words).encode("utf-32-le", "surrogatepass")
        hashes = np.frombuffer(text, np.uint32).reshape(len(words), -1).astype(np.uint64) + np.uint64(1)
        sizes, row = np.ones(hashes.shape, np.int64), np.arange(len(words))
        scores = self.joins(hashes, sizes)
        while True:
            best = scores.argmax(1) if scores.shape[1] else np.zeros(len(row), np.int64)
            live = scores.max(1, initial=-np.inf) > -np.inf
            for k, ids, lengths in zip(row[~live].tolist(), self.find(hashes[~live]).tolist(), sizes[~live].tolist(), strict=True):
                found[k] = tuple(ids) if min(ids) >= 0 else self.with_bytes(words[k], ids, lengths)
            if not live.any():
                return found
            hashes, sizes, scores, best, row = hashes[live], sizes[live], scores[live], best[live], row[live]
            each, width = np.arange(len(row)), hashes.shape[1] - 1
            hashes[each, best] = hashes[each, best] * self.powers[sizes[each, best + 1]] + hashes[each, best + 1]
            sizes[each, best] += sizes[each, best + 1]
            others = np.arange(width + 1) != best[:, None] + 1
            hashes, sizes = hashes[others].reshape(-1, width), sizes[others].reshape(-1, width)
            scores = scores[np.arange(width) != best[:, None]].reshape(len(row), width - 1)
            # Only the joins on both sides of the new part change.
            for left in (best - 1, best):
                near = np.flatnonzero((left >= 0) & (left < width - 1))
                pair = left[near, None] + np.arange(2)
                scores[near, left[near]] = self.joins(hashes[near[:, None], pair], sizes[near[:, None], pair])[:, 0]

    def with_bytes(self, word: str, ids: list[int], sizes: list[int]) -> tuple[int, ...]:
        """Pieces of a word in which some characters are no piece and become their bytes."""
        found, place = [], 0
        for piece, size in zip(ids, sizes, strict=True):
            found += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[place].encode("utf-8", "replace")]
            place += size
        return tuple(found)

    def split(self, text: str | None) -> list[str]:
        """Words with their leading blanks; very long ones in parts that no piece connects."""
        found = WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []
        if text and len(text) > LONGEST_WORD and max(map(len, found)) > LONGEST_WORD:
            return [part for word in found for part in self.parts(word)]
        return found

    def parts(self, word: str) -> Iterator[str]:
        start = 0
        if len(word) > LONGEST_WORD:
            for k in range(1, len(word)):
                if word[k - 1 : k + 1] not in self.joined:
                    yield word[start:k]
                    start = k
        yield word[start:]

    def learn(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Pieces of all given words; short ones are remembered."""
        groups, found = defaultdict(list), {}
        for word in words:
            if word not in self.words:
                groups[len(word)].append(word)
        for length, group in groups.items():
            step = max(1, TABLE // length)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                found.update(zip(part, self.search(part), strict=True))
        if len(self.words) > HELD:
            found.update({w: self.words[w] for w in words if w in self.words})
            self.words = {}
        self.words.update({w: p for w, p in found.items() if len(w) <= LONGEST_WORD})
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        split = [self.split(t) for t in texts]
        new = self.learn(set(chain.from_iterable(split)))
        known = self.words
        return [np.fromiter(chain.from_iterable(known.get(w) or new[w] for w in words), np.int32) for words in split]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of piece ids: pieces and bytes are joined, and the first word's blank is taken off."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").replace(BLANK, " ")
        return text[1:] if text.startswith(" ") else text


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", pieces_col: str = "pieces") -> DataFrame:
    """Add the piece ids of every whole text as an array of integers.

    Null and empty texts have no pieces.  All rows and columns are kept; a
    column that has the new column's name already is replaced.  The file must
    be readable where Spark's driver runs.
    """
    return _with_column(docs, model_file, text_col, pieces_col, "array<int>", _encoded)


def decode_pieces(coded: DataFrame, model_file: str, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """Add the text of every array of piece ids; no ids give an empty text."""
    return _with_column(coded, model_file, pieces_col, text_col, "string", _decoded)


def _encoded(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts.to_pylist())
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)])))


def _decoded(codec: PieceCodec, pieces: pa.Array) -> pa.Array:
    return pa.array([codec.decode(p.values.to_numpy(zero_copy_only=False)) if p.is_valid and len(p) else "" for p in pieces], pa.string())


def _with_column(
    rows: DataFrame, model_file: str, source: str, target: str, kind: str, change: Callable[[PieceCodec, pa.Array], pa.Array]
) -> DataFrame:
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(kind)
    def convert(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model.value)
        for part in parts:
            pieces = [change(codec, part.slice(start, ROWS)) for start in range(0, len(part), ROWS)]
            yield pa.concat_arrays(pieces) if pieces else change(codec, part)

    return rows.withColumn(target, convert(F.col(source)))
