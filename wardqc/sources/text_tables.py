"""Delimited and fixed-width text exports with null tokens and type inference.

Text is read as strings first.  Null tokens become NULL per cell, then one
aggregation pass counts, for every candidate column, the values that fail
each type's pattern; the narrowest type that every non-null value fits is
chosen (bigint, then double, then boolean, else string).  Timestamps are never
inferred.  Columns a contract declares as strings are never inferred either,
so ids and ZIP codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc.contracts import Contract
from wardqc.functions.values import PLAIN_NUMBER
from wardqc.sources.csv_records import read_csv_text

# Whole-field values read as missing in text exports.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?(" + PLAIN_NUMBER.strip("^$") + r"|inf|Inf|INF|infinity|Infinity)$"
_BOOLEAN = r"^(?i)(true|false)$"


def _q(name: str):
    return F.col(f"`{name}`")


def null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Whole-field null tokens to NULL in every string column."""
    toks = list(tokens)
    return df.select(*[
        F.when(_q(c).isin(toks), F.lit(None).cast("string")).otherwise(_q(c)).alias(c) for c in df.columns
    ])


def infer_types(df: DataFrame, keep_text: set[str] = frozenset()) -> DataFrame:
    """Casts string columns to the narrowest type all their non-null values fit.

    One aggregation pass decides every column; all-null columns become double.
    """
    cands = [c for c in df.columns if c not in keep_text]
    if not cands:
        return df
    aggs = []
    for i, c in enumerate(cands):
        v = _q(c)
        nn = v.isNotNull()
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(nn & ~(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"i{i}"),
            F.count_if(nn & ~v.rlike(_NUMBER)).alias(f"d{i}"),
            F.count_if(nn & ~v.rlike(_BOOLEAN)).alias(f"b{i}"),
        ]
    stats = df.agg(*aggs).first()
    exprs = []
    for c in df.columns:
        if c not in cands:
            exprs.append(_q(c))
            continue
        i = cands.index(c)
        v = _q(c)
        if stats[f"n{i}"] == 0:
            exprs.append(v.try_cast("double").alias(c))
        elif stats[f"i{i}"] == 0:
            exprs.append(v.try_cast("bigint").alias(c))
        elif stats[f"d{i}"] == 0:
            exprs.append(v.try_cast("double").alias(c))
        elif stats[f"b{i}"] == 0:
            exprs.append((F.lower(v) == "true").alias(c))
        else:
            exprs.append(v)
    return df.select(*exprs)


def _text_columns(contract: Contract | None) -> set[str]:
    if contract is None:
        return set()
    return {c for c, t in contract.columns if t == "string"}


def read_csv(spark: SparkSession, path: str, contract: Contract | None = None, tokens=NULL_TOKENS) -> DataFrame:
    """A CSV export with header, null tokens and type inference.

    With a contract, its string columns stay strings.  Quoted values may hold
    commas, doubled quotes and line breaks; one large file is still read by
    several tasks.
    """
    return infer_types(null_tokens(read_csv_text(spark, path), tokens), _text_columns(contract))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """A range-rule CSV (key, lower_limit, upper_limit) as typed rules.

    Accepts a UTF-8 byte-order mark, CRLF line ends and space-padded numbers;
    an empty limit is NULL, and infinite ones are kept.  The key column,
    whatever its header, is returned as `category`, exactly as written: quoted
    keys may hold commas, doubled quotes, line breaks and outer spaces.
    """
    raw = spark.read.options(header=True, multiLine=True, escape='"', encoding="UTF-8",
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    names = {c.replace("\ufeff", "").strip(): c for c in raw.columns}
    lower, upper = names.get("lower_limit", raw.columns[1]), names.get("upper_limit", raw.columns[2])

    def num(c):
        t = F.trim(_q(c))
        return F.when(t.rlike(_NUMBER), t.try_cast("double")).alias

    return raw.select(_q(raw.columns[0]).alias("category"), num(lower)("lower_limit"), num(upper)("upper_limit"))


def fixed_width_spans(lines: list[str]) -> list[tuple[int, int]]:
    """Column spans: maximal runs of positions where some sampled line has a non-space."""
    width = max((len(x) for x in lines), default=0)
    used = [False] * width
    for line in lines:
        for i, ch in enumerate(line):
            if not ch.isspace():
                used[i] = True
    spans, start = [], None
    for i, u in enumerate(used + [False]):
        if u and start is None:
            start = i
        elif not u and start is not None:
            spans.append((start, i))
            start = None
    return spans


def used_positions(lines: DataFrame) -> str:
    """A line with a mark wherever some line has a non-space.

    Each line's used positions become the bits of a few numbers, which one
    aggregation combines.
    """
    bits = 60
    width = lines.agg(F.max(F.length("value"))).first()[0] or 0
    if not width:
        return ""
    marks = lines.select(F.regexp_replace(F.regexp_replace("value", r"\S", "1"), r"\s", "0").alias("marks"))
    parts = [F.rpad(F.substring("marks", i + 1, bits), bits, "0") for i in range(0, width, bits)]
    used = marks.agg(*(F.bit_or(F.conv(p, 2, 10).cast("long")).alias(f"p{i}") for i, p in enumerate(parts))).first()
    return "".join(f"{n:0{bits}b}" for n in used).replace("0", " ").replace("1", "x").rstrip()


def rows_like_header(lines: DataFrame, header: str) -> int:
    """How many lines equal the header without being the first line of their file."""
    value = F.regexp_replace("value", "\r$", "")
    placed = lines.select((value == F.lit(header)).alias("equal"), F.col("_metadata.file_path").alias("file"),
                          F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"))
    files = placed.groupBy("file").agg(F.count_if("equal").alias("n"), F.min_by("equal", "place").alias("first"))
    return files.agg(F.sum(F.col("n") - F.coalesce(F.col("first").cast("int"), F.lit(0)))).first()[0]


class BinaryContentError(ValueError):
    """A file given as text holds binary data."""


def read_fixed_width(
    spark: SparkSession,
    path: str,
    spans: list[tuple[int, int]] | None = None,
    contract: Contract | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """Fixed-width text with a header line; spans inferred from all lines.

    Only the header and one pattern of used positions per task reach the
    driver; the split into columns runs on the executors.  The header is
    dropped where it is the first line of a file; rows with the same text are
    kept, after all others.  Binary content is refused.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.first()
    if first is None:
        raise ValueError(f"{path} is empty")
    header = first["value"].rstrip("\r")
    if not lines.where(F.col("value").contains("\x00") | F.col("value").contains("\ufffd")).isEmpty():
        raise BinaryContentError(f"{path} holds binary content, not fixed-width text")
    if spans is None:
        spans = fixed_width_spans([header, used_positions(lines)])
    names = [header[a:b].strip() or f"column_{i}" for i, (a, b) in enumerate(spans)]
    value = F.regexp_replace(F.col("value"), "\r$", "")
    rows, repeated = lines.where(value != F.lit(header)), rows_like_header(lines, header)
    if repeated:
        rows = rows.unionAll(spark.range(repeated).select(F.lit(header).alias("value")))
    body = rows.select(*[
        F.trim(F.substring(value, a + 1, b - a)).alias(n) for (a, b), n in zip(spans, names)
    ])
    return infer_types(null_tokens(body, tokens), _text_columns(contract))
