"""Numbers held as text: checking and extracting them.

Both operators are narrow projections plus, for extraction, one scalar
subquery that decides once per table whether every value is a plain number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.functions.values import FIRST_UNSIGNED_DECIMAL, extract_first_number, is_plain_number, parse_double


def non_numeric_check(df: DataFrame, column: str, numeric_column: str | None = None) -> DataFrame:
    """One row: rows, bad_values (NULL or not a plain number), any_non_numeric and
    whether a numeric companion column came with the data."""
    c = F.col(column)
    bad = c.isNull() | ~is_plain_number(c)
    has = numeric_column is not None and numeric_column in df.columns
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_values")).select(
        "rows",
        "bad_values",
        (F.col("bad_values") > 0).alias("any_non_numeric"),
        F.lit(has).alias("has_numeric_column"),
    )


def extract_numeric(
    df: DataFrame, source: str, target: str, pattern: str = FIRST_UNSIGNED_DECIMAL, plain_cast_when_clean: bool = True
) -> DataFrame:
    """Adds `target` derived from the text in `source`, unless `target` already exists.

    When some non-null value is not a plain number, every row takes the first
    match of `pattern` (default: first unsigned decimal, ignoring sign,
    exponent and separators).  When all values are plain numbers, they are cast
    as they are, so '-3.2' keeps its sign.
    """
    if target in df.columns:
        return df
    c = F.col(source)
    extracted = extract_first_number(c, pattern)
    if not plain_cast_when_clean:
        return df.withColumn(target, extracted)
    all_plain = df.agg((F.count_if(c.isNotNull() & ~is_plain_number(c)) == 0).alias("all_plain")).scalar()
    return df.withColumn(target, F.when(all_plain, parse_double(c)).otherwise(extracted))


def with_plain_numbers(df: DataFrame, source: str, target: str) -> DataFrame:
    """Adds `target` as the plain numeric value of `source` (NULL where it is not a plain number)."""
    if target in df.columns:
        return df
    return df.withColumn(target, parse_double(F.col(source)))
