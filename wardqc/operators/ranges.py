"""Plausible-range rules: normalisation, masking and outlier reporting.

Rules are a small dimension table of (rule_set, category, lower_limit,
upper_limit).  After a size check they are collected once and applied as a map
literal (long tables) or as per-column literals (wide tables), so masking is a
single projection with no join and no shuffle.  Only when a rule set is too
large to inline does masking fall back to an equi-join, whose strategy is then
chosen by adaptive execution from runtime sizes.

An outlier is strictly below the lower or strictly above the upper limit; the
limits themselves are valid, a NULL limit leaves that side open, and NULL or
NaN values are never outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardqc.functions.values import col_of, null_nan

# Largest rule set applied as literals; beyond it masking uses a join.
MAX_INLINE_RULES = 20_000


def normalize_rules(rules: DataFrame) -> DataFrame:
    """One effective range per (rule_set, category), as masking applies repeated rules.

    The lower limit is the largest non-null lower limit, the upper limit the
    smallest non-null upper limit; NaN limits count as NULL.  `rules` counts
    the input rows for the key.
    """
    return (
        rules.select(
            "rule_set",
            "category",
            null_nan(F.col("lower_limit").cast("double")).alias("lower_limit"),
            null_nan(F.col("upper_limit").cast("double")).alias("upper_limit"),
        )
        .groupBy("rule_set", "category")
        .agg(
            F.max("lower_limit").alias("lower_limit"),
            F.min("upper_limit").alias("upper_limit"),
            F.count(F.lit(1)).alias("rules"),
        )
    )


@dataclass(frozen=True)
class Limits:
    """Effective limits of one rule set: category -> (lower, upper)."""

    by_key: dict[str, tuple[float | None, float | None]]
    rules_df: DataFrame | None = None

    @property
    def inline(self) -> bool:
        return self.rules_df is None

    def keys(self) -> list[str]:
        """Every category that has a rule, whatever the size of the rule set."""
        if self.inline:
            return sorted(self.by_key)
        return sorted(r["category"] for r in self.rules_df.select("category").collect())


def rule_limits(rules: DataFrame, rule_set: str, category_col: str = "category") -> Limits:
    """Reduce one rule set and, when its size allows, collect it for inlining."""
    reduced = normalize_rules(
        rules.where(F.col("rule_set") == rule_set).withColumnRenamed(category_col, "category")
    ).where(F.col("category").isNotNull())
    cols = reduced.select("category", "lower_limit", "upper_limit")
    rows = cols.limit(MAX_INLINE_RULES + 1).collect()
    if len(rows) > MAX_INLINE_RULES:
        return Limits({}, cols)
    return Limits({r["category"]: (r["lower_limit"], r["upper_limit"]) for r in rows})


def is_outlier(value, lower, upper) -> Column:
    """Strictly outside [lower, upper]; NULL and NaN values and NULL limits never trip it."""
    v = null_nan(col_of(value))
    lo, hi = col_of(lower), col_of(upper)
    return F.coalesce(v < lo, F.lit(False)) | F.coalesce(v > hi, F.lit(False))


def limits_map(limits: Limits) -> Column:
    """The inlined rules as a map literal: category -> (lower_limit, upper_limit)."""
    entries = []
    for key in limits.keys():
        lo, hi = limits.by_key[key]
        entries += [
            F.lit(key),
            F.struct(F.lit(lo).cast("double").alias("lower_limit"), F.lit(hi).cast("double").alias("upper_limit")),
        ]
    if not entries:
        return F.create_map().cast("map<string,struct<lower_limit:double,upper_limit:double>>")
    return F.create_map(*entries)


def with_limits(df: DataFrame, limits: Limits, category: str) -> DataFrame:
    """Adds `__lower` and `__upper` for each row's category (exact match)."""
    cat = F.col(category)
    if limits.inline:
        hit = F.when(cat.isNotNull(), F.try_element_at(limits_map(limits), cat))
        return df.withColumns({"__lower": hit["lower_limit"], "__upper": hit["upper_limit"]})
    r = limits.rules_df.select(
        F.col("category").alias("__rule_key"),
        F.col("lower_limit").alias("__lower"),
        F.col("upper_limit").alias("__upper"),
    )
    return df.join(r, cat == F.col("__rule_key"), "left").drop("__rule_key")


def mask_outliers_long(df: DataFrame, limits: Limits, category: str, value: str) -> DataFrame:
    """Null `value` where it is outside its category's range; every row kept, NaN nulled."""
    out = with_limits(df, limits, category)
    v = null_nan(F.col(value))
    masked = F.when(is_outlier(v, "__lower", "__upper"), F.lit(None).cast("double")).otherwise(v)
    return out.withColumn(value, masked).drop("__lower", "__upper")


def outlier_details_long(df: DataFrame, limits: Limits, category: str, value: str, keep: list[str]) -> DataFrame:
    """The outlying rows with their category's limits; repeats kept."""
    out = with_limits(df, limits, category)
    return out.where(is_outlier(value, "__lower", "__upper")).select(
        *keep,
        F.col("__lower").alias("lower_limit"),
        F.col("__upper").alias("upper_limit"),
    )


def outlier_totals_long(df: DataFrame, limits: Limits, category: str, value: str) -> DataFrame:
    """One row: total_rows, outlier_count and their ratio (NULL for an empty table)."""
    out = with_limits(df, limits, category)
    return out.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_outlier(value, "__lower", "__upper")).alias("outlier_count"),
    ).select(
        "total_rows",
        "outlier_count",
        F.try_divide(F.col("outlier_count").cast("double"), F.col("total_rows")).alias("outlier_ratio"),
    )


def outlier_summary_long(df: DataFrame, limits: Limits, category: str, value: str, total_rows=None,
                         rows: str | None = None) -> DataFrame:
    """Per ruled category with outliers: limits, count and percent of all rows.

    All rows are grouped by category in one pass (partial aggregation keeps
    the shuffle to one row per category and partition); the table total comes
    from the same small aggregate, so the table is scanned once.  `rows` names
    a column that tells how many rows each row stands for.
    """
    out = with_limits(df, limits, category)
    n = F.col(rows) if rows else F.lit(1)
    grouped = out.groupBy(F.col(category).alias("category")).agg(
        F.sum(n).alias("__rows"),
        F.sum(F.when(is_outlier(value, "__lower", "__upper"), n).otherwise(0)).alias("outlier_count"),
        F.max("__lower").alias("lower_limit"),
        F.max("__upper").alias("upper_limit"),
    )
    total = F.lit(total_rows) if total_rows is not None else F.sum("__rows").over(Window.partitionBy())
    return (
        grouped.withColumn("__total", total)
        .where(F.col("outlier_count") > 0)
        .select(
            "category",
            "lower_limit",
            "upper_limit",
            "outlier_count",
            F.try_divide(F.col("outlier_count") * F.lit(100.0), F.col("__total")).alias("outlier_pct"),
        )
    )


def wide_limits(limits: Limits, columns: list[str]) -> dict[str, tuple]:
    """Rules that name existing columns; rules for absent columns are skipped."""
    present = set(columns)
    if not limits.inline:
        named = limits.rules_df.where(F.col("category").isin(list(columns))).collect()
        return {r["category"]: (r["lower_limit"], r["upper_limit"]) for r in named}
    return {k: v for k, v in limits.by_key.items() if k in present}


def mask_outliers_wide(df: DataFrame, limits: Limits) -> DataFrame:
    """Null each ruled cell outside its column's range; NaN nulled in ruled columns."""
    ruled = wide_limits(limits, df.columns)
    repl = {}
    for c, (lo, hi) in ruled.items():
        v = null_nan(F.col(c))
        outside = is_outlier(v, F.lit(lo).cast("double"), F.lit(hi).cast("double"))
        repl[c] = F.when(outside, F.lit(None).cast("double")).otherwise(v)
    return df.withColumns(repl) if repl else df


def _outlier_cells(limits: dict[str, tuple]) -> Column:
    """Array of (attribute, value, lower_limit, upper_limit) for the outlying cells of a row."""
    cells = [
        F.struct(
            F.lit(c).alias("attribute"),
            null_nan(F.col(c)).cast("double").alias("value"),
            F.lit(lo).cast("double").alias("lower_limit"),
            F.lit(hi).cast("double").alias("upper_limit"),
        )
        for c, (lo, hi) in sorted(limits.items())
    ]
    return F.filter(F.array(*cells), lambda x: is_outlier(x["value"], x["lower_limit"], x["upper_limit"]))


def outlier_details_wide(df: DataFrame, limits: Limits, keep: list[str]) -> DataFrame:
    """One row per outlying cell: the kept columns, attribute, value and limits.

    Only outlying cells are expanded, so the cost is one narrow pass.
    """
    ruled = wide_limits(limits, df.columns)
    if not ruled:
        empty = [F.lit(None).cast("string").alias("attribute")] + [
            F.lit(None).cast("double").alias(c) for c in ("value", "lower_limit", "upper_limit")
        ]
        return df.select(*keep, *empty).limit(0)
    return df.select(*keep, F.inline(_outlier_cells(ruled)))


def outlier_totals_wide(df: DataFrame, limits: Limits) -> DataFrame:
    """One row: total_rows, outlier_cells over all ruled columns and cells per row."""
    ruled = wide_limits(limits, df.columns)
    cells = [
        F.count_if(is_outlier(c, F.lit(lo).cast("double"), F.lit(hi).cast("double")))
        for c, (lo, hi) in ruled.items()
    ]
    total_cells = sum(cells[1:], cells[0]) if cells else F.lit(0).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        total_cells.cast("bigint").alias("outlier_cells"),
    ).select(
        "total_rows",
        "outlier_cells",
        F.try_divide(F.col("outlier_cells").cast("double"), F.col("total_rows")).alias("outlier_ratio"),
    )
