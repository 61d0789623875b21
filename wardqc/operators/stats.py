"""Summary statistics: per category, per column and per group and measure.

Every summary starts from one reduction: the input is reduced to distinct
(group, value) counts, which partial aggregation performs on each partition
before the shuffle.  All statistics are computed from those counts:

* count, missing, min, max and mean directly;
* the sample standard deviation in two passes over the counts (the group mean
  first, then the weighted squared deviations), which stays numerically
  stable;
* exact quantiles, interpolated linearly at position p*(n-1), by distributed
  selection: the counts are range-partitioned by (group, value), so a group
  with many distinct values is spread over many tasks; per-partition totals
  give each partition's rank offset, a running sum inside each partition gives
  every value's rank interval, and only the (at most two per quantile) values
  whose interval holds a target rank are kept.  No task ever holds a whole
  group, and nothing but the final rows reaches the driver.

`approx=True` uses `percentile_approx` instead (rank error bounded by
1/accuracy) for a single pass with bounded memory per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardqc.functions.values import null_nan

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000
#: Ranges into which the exact quantiles split each group's values.
VALUE_RANGES = 1024


def quartiles(v: Column, approx: bool = False) -> Column:
    """Quartiles of one column as an array, for single-pass aggregations."""
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    if approx:
        return F.percentile_approx(v, probs, APPROX_ACCURACY)
    return F.percentile(v, probs)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL; the keys are kept once, from the left."""
    if not keys:
        raise ValueError("a join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def value_counts(df: DataFrame, groups: list[str], value: Column) -> DataFrame:
    """(groups..., __v, __c): rows per group and value, NULL values included."""
    return df.select(*groups, value.alias("__v")).groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c"))


def quantiles_from_counts(counts: DataFrame, groups: list[str], probs=QUARTILES,
                          partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group from (groups..., __v, __c) value counts; NULL values are ignored.

    Each group's values are split into `partitions` ranges between its extremes,
    so a large group spans many tasks; totals per range tell which ranges hold
    the wanted ranks.  A value's range depends on the data alone, never on how
    Spark lays out partitions.

    Returns (groups..., __q0, __q1, ...), one row per group that has values.
    """
    # NULL values stay in as zero-weight rows rather than being filtered out:
    # every consumer of `counts` then shares one plan, and its shuffle is reused.
    weight = F.when(F.col("__v").isNotNull(), F.col("__c")).otherwise(F.lit(0))
    # Fourth roots keep a few extreme readings from stretching the ranges; square roots round monotonically.
    v = F.col("__v").cast("double")
    place = F.signum(v) * F.sqrt(F.sqrt(F.abs(v)))
    # Asking for the counts too makes this read the same columns as the rest, so that they share one shuffle.
    seen = F.when(F.col("__c") > 0, place)
    edges = counts.groupBy(*groups).agg(F.min(seen).alias("__least"), F.max(seen).alias("__most"))
    share = F.try_divide(place - F.col("__least"), F.col("__most") - F.col("__least"))
    last = (partitions or VALUE_RANGES) - 1
    part = F.when(F.isnan(share), last).otherwise(F.least(F.floor(share * (last + 1)), F.lit(last)))
    ranged = _join(counts, edges, groups).withColumns({"__pid": F.coalesce(part, F.lit(0)).cast("int"), "__w": weight})
    ranged = ranged.drop("__least", "__most")

    per_part = ranged.groupBy("__pid", *groups).agg(F.sum("__w").alias("__pc"))
    by_group = Window.partitionBy(*groups)
    upto = by_group.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_part.select(
        "__pid", *groups,
        (F.sum("__pc").over(upto) - F.col("__pc")).alias("__off"),
        F.sum("__pc").over(by_group).alias("__n"),
    )

    inside = Window.partitionBy("__pid", *groups).orderBy("__v").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    run = ranged.withColumn("__cum", F.sum("__w").over(inside))
    located = _join(run, offsets, ["__pid", *groups])
    end = F.col("__off") + F.col("__cum")
    start = end - F.col("__w")
    n = F.col("__n")

    hits, aggs = [], [F.max("__n").alias("__n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (n - 1)
        k = F.floor(pos)
        k2 = F.least(k + 1, n - 1)
        has_k = (k >= start) & (k < end)
        has_k2 = (k2 >= start) & (k2 < end)
        hits += [has_k, has_k2]
        aggs += [F.max(F.when(has_k, F.col("__v"))).alias(f"__lo{i}"),
                 F.max(F.when(has_k2, F.col("__v"))).alias(f"__hi{i}")]
    any_hit = reduce(lambda a, b: a | b, hits)
    picked = located.where(any_hit).groupBy(*groups).agg(*aggs)
    outs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo{i}").cast("double"), F.col(f"__hi{i}").cast("double")
        outs.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(f"__q{i}"))
    return picked.select(*groups, *outs)


def _moments(counts: DataFrame, groups: list[str], with_std: bool) -> DataFrame:
    """(groups..., __rows, n, min, mean, max[, std]) from value counts."""
    v, c = F.col("__v"), F.col("__c")
    nn = F.when(v.isNotNull(), c).otherwise(F.lit(0))
    stats = counts.groupBy(*groups).agg(
        F.sum("__c").alias("__rows"),
        F.sum(nn).alias("n"),
        F.min("__v").alias("min"),
        F.try_divide(F.sum(v * c), F.sum(F.when(v.isNotNull(), c))).alias("mean"),
        F.max("__v").alias("max"),
    )
    if not with_std:
        return stats
    means = stats.select(*groups, F.col("mean").alias("__mean"))
    dev = _join(counts, means, groups).groupBy(*groups).agg(
        F.sum(c * (v - F.col("__mean")) * (v - F.col("__mean"))).alias("__ss")
    )
    return _join(stats, dev, groups, "left").select(
        *stats.columns,
        F.when(F.col("n") > 1, F.sqrt(F.col("__ss") / (F.col("n") - 1))).alias("std"),
    )


def _summary(df: DataFrame, groups: list[str], value: Column, with_std: bool, approx: bool) -> DataFrame:
    """(groups..., __rows, n, min, mean, max, [std,] q1, median, q3) per group."""
    if approx:
        v = value.alias("__v")
        base = df.select(*groups, v)
        aggs = [F.count(F.lit(1)).alias("__rows"), F.count("__v").alias("n"), F.min("__v").alias("min"),
                F.avg("__v").alias("mean"), F.max("__v").alias("max")]
        if with_std:
            aggs.append(F.stddev_samp("__v").alias("std"))
        aggs.append(quartiles(F.col("__v"), approx=True).alias("__qa"))
        out = base.groupBy(*groups).agg(*aggs)
        return out.select(*[c for c in out.columns if c != "__qa"],
                          *[F.col("__qa")[i].alias(nm) for i, nm in enumerate(("q1", "median", "q3"))])
    return summary_from_counts(value_counts(df, groups, value), groups, with_std)


def summary_from_counts(counts: DataFrame, groups: list[str], with_std: bool = False) -> DataFrame:
    """(groups..., __rows, n, min, mean, max, [std,] q1, median, q3) from (groups..., __v, __c) counts."""
    moments = _moments(counts, groups, with_std)
    qs = quantiles_from_counts(counts, groups)
    joined = _join(moments, qs, groups, "left")
    return joined.select(*moments.columns, F.col("__q0").alias("q1"), F.col("__q1").alias("median"),
                         F.col("__q2").alias("q3"))


def category_summary(df: DataFrame, category: str, value: str, total_rows=None, approx: bool = False) -> DataFrame:
    """Per non-null category: n, missing percent of all rows, min, mean, quartiles, max.

    Rows with a NULL category form no output row but stay in the denominator.
    An all-null category keeps its row with n = 0 and NULL statistics.
    """
    v = null_nan(F.col(value).cast("double"))
    grouped = _summary(df.select(F.col(category).alias("category"), F.col(value)), ["category"], v, False, approx)
    return finish_category_summary(grouped, total_rows)


def finish_category_summary(grouped: DataFrame, total_rows=None) -> DataFrame:
    """Summary rows for non-null categories, missing percent over all rows of the table."""
    total = F.lit(total_rows) if total_rows is not None else F.sum("__rows").over(Window.partitionBy())
    return (
        grouped.withColumn("__total", total)
        .where(F.col("category").isNotNull())
        .select(
            "category",
            F.col("n").cast("bigint").alias("n"),
            F.try_divide((F.col("__rows") - F.col("n")) * F.lit(100.0), F.col("__total")).alias("missing_pct"),
            "min", "mean", "q1", "median", "q3", "max",
        )
    )


def _long(df: DataFrame, keys: list[str], measures: list[str], name: str) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(m).alias(name), null_nan(F.col(f"`{m}`").cast("double")).alias("__x")) for m in measures
    ])
    return df.select(*keys, F.inline(cells))


def _measure_table(df: DataFrame, keys: list[str], measures: list[str], name: str, approx: bool) -> DataFrame:
    long = _long(df, keys, measures, name)
    return _finish_measures(_summary(long, [*keys, name], F.col("__x"), True, approx), keys, name)


def _finish_measures(summary: DataFrame, keys: list[str], name: str) -> DataFrame:
    return summary.select(*keys, name, F.col("n").cast("bigint").alias("count"),
                          "mean", "std", "min", "q1", "median", "q3", "max")


def measure_counts(df: DataFrame, keys: list[str], measures: list[str], name: str = "attribute") -> DataFrame:
    """(keys..., name, __v, __c): rows per group, measure and value, from which every measure summary follows."""
    return value_counts(_long(df, keys, measures, name), [*keys, name], F.col("__x"))


def measure_summary_from_counts(counts: DataFrame, keys: list[str], name: str = "attribute") -> DataFrame:
    """The summary per group and measure from `measure_counts`, whose keys may be more than `keys`.

    Counts with a NULL in any of `keys` are left out.
    """
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))
    merged = counts.where(whole).groupBy(*keys, name, "__v").agg(F.sum("__c").alias("__c"))
    return _finish_measures(summary_from_counts(merged, [*keys, name], with_std=True), keys, name)


def describe_numeric(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """One row per column: count, mean, sample std, min, quartiles, max (NaN as NULL)."""
    return _measure_table(df, [], columns, "column_name", approx)


def group_measure_summary(df: DataFrame, groups: list[str], measures: list[str], approx: bool = False) -> DataFrame:
    """Per group and measure: count, mean, sample std, min, quartiles, max.

    Rows with a NULL in any group key are left out.  Every measure appears for
    every group present, with count 0 when the group has no value for it.
    """
    cond = reduce(lambda a, b: a & b, [F.col(g).isNotNull() for g in groups], F.lit(True))
    return _measure_table(df.where(cond), groups, measures, "attribute", approx)
