"""Token counts of a byte-level BPE vocabulary without moving any token.

Texts fall into pre-tokens, which are encoded one by one, so a text's count is
the sum of its pre-tokens' lengths.  Frequent pre-tokens are looked up in a
small broadcast table; each worker encodes the others once and remembers them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts with other characters are cut by the tokenizer itself, whose Unicode version may know fewer letters.
FAMILIAR = regex.compile(r"[\x00-\u0557\u2000-\u206f]*")
#: Pre-tokens in the broadcast table, and characters of the longest: together they bound its size.
FREQUENT, LONGEST = 50_000, 32
#: Texts, and characters of each, in which the frequent pre-tokens are looked for; all texts are then counted as a whole.
SAMPLE, OPENING = 2000, 20_000
#: Pre-tokens that a worker remembers.
HELD = 1 << 19


def cut(text: str, tokenizer: Tokenizer) -> list[str]:
    """The pre-tokens of a text."""
    if FAMILIAR.fullmatch(text):
        return PRE_TOKEN.findall(text)
    return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class Lengths(dict):
    """Tokens by pre-token; a missing one is encoded, and remembered while there is room."""

    def __init__(self, known: dict[str, int], tokenizer: Tokenizer):
        super().__init__(known)
        self.tokenizer, self.known = tokenizer, len(known)

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST:
            if len(self) >= self.known + HELD:
                for old in list(self)[self.known :]:
                    del self[old]
            self[piece] = n
        return n


def frequent_pieces(docs: DataFrame, text_col: str) -> list[str]:
    """The most frequent pre-tokens of about SAMPLE texts: the table steers speed, not results."""
    text = F.col(text_col).cast("string")
    share = SAMPLE / max(SAMPLE, docs.count())
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    seen: Counter = Counter()
    for row in docs.where(draw).select(F.left(text, F.lit(OPENING)).alias("text")).limit(2 * SAMPLE).collect():
        seen.update(PRE_TOKEN.findall(row.text or ""))
    return [p for p, n in seen.most_common(FREQUENT) if len(p) <= LONGEST and n > 1]


def token_counts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every whole text: doc_id, n_bytes, n_tokens, over_limit.

    Counts equal those of the `tokenizers` library for the file, without added
    special tokens; a special token's own string inside a text is that token.
    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows and null ids
    are kept as they are.  The file must be readable where Spark's driver runs.
    """
    spec = Tokenizer.from_file(tokenizer_file)
    spec.no_truncation()
    spec.no_padding()
    special = [t.content for t in spec.get_added_tokens_decoder().values()]
    pieces = frequent_pieces(docs, text_col)
    sizes = [len(e.ids) for e in spec.encode_batch(pieces, add_special_tokens=False)]
    table = docs.sparkSession.sparkContext.broadcast((spec.to_str(), dict(zip(pieces, sizes, strict=True))))

    @F.pandas_udf("long")
    def count_tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        saved, known = table.value
        tokenizer = Tokenizer.from_str(saved)
        lengths = Lengths(known, tokenizer)

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            if any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            return sum(map(lengths.__getitem__, cut(text, tokenizer)))

        for texts in parts:
            yield texts.map(tokens, na_action=None).astype("int64")

    text = F.col(text_col).cast("string")
    counted = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
