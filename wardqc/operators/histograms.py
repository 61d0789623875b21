"""Equal-width histograms per group, as bin-count tables.

Each group is binned over its own finite range.  Values are first reduced to
distinct (group, value) counts, which partial aggregation does on every
partition before the shuffle, so a hot group never sends all its rows to one
task.  The per-group ranges are a small aggregate joined back to the value
counts; adaptive execution broadcasts it when its runtime size allows.

Bin placement follows the usual half-open rule with a closed last bin: an
initial index from floor((v - lo) / step) is moved by one when v falls outside
its bin's edges edge_i = lo + i * step.  A group whose values are all equal is
widened by 0.5 on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.functions.values import null_nan


def _finite(v):
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def category_histogram(df: DataFrame, category: str, value: str, bins: int = 30, rows: str | None = None) -> DataFrame:
    """(category, bin, bin_lower, bin_upper, n) for every non-null category with finite values.

    Empty bins are included with n = 0; the counts of a group sum to its
    number of finite values.  `rows` names a column that tells how many rows
    each row stands for.
    """
    v = null_nan(F.col(value).cast("double"))
    counted = F.col(rows) if rows else F.lit(1)
    vals = (
        df.select(F.col(category).cast("string").alias("category"), v.alias("v"), counted.alias("c"))
        .where(F.col("category").isNotNull())
        .groupBy("category", "v")
        .agg(F.sum("c").alias("c"))
        # Tied to the count, this test stays above the grouping, where it costs once per distinct value.
        .where(F.when(_finite(F.col("v")), F.col("c")) > 0)
    )
    # The finite count keeps this aggregate on top of the value counts, so both
    # uses of `vals` share one shuffle and the input is scanned once.
    ranges = vals.groupBy("category").agg(
        F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.sum("c").alias("finite")
    ).where(F.col("finite") > 0)
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "category",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    lo, step, x = F.col("lo"), F.col("step"), F.col("v")
    i0 = F.least(F.floor((x - lo) / step), F.lit(bins - 1)).cast("int")
    edge = lo + i0 * step
    edge_next = lo + (i0 + 1) * step
    idx = (
        F.when(x < edge, i0 - 1)
        .when((x >= edge_next) & (i0 < bins - 1), i0 + 1)
        .otherwise(i0)
    )
    counts = (
        vals.join(ranges, "category")
        .select("category", idx.alias("bin"), "c")
        .groupBy("category", "bin")
        .agg(F.sum("c").alias("n"))
    )
    grid = ranges.select("category", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["category", "bin"], "left").select(
        "category",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("step")).alias("bin_lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("step")).alias("bin_upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def measure_histogram(
    df: DataFrame,
    measures: list[str],
    device: str,
    mode: str | None = None,
    bins: int = 20,
    device_col: str = "device_category",
    mode_col: str = "mode_category",
) -> DataFrame:
    """Histograms of several wide measures for one device (and optionally one mode).

    The device and mode filters run before the measures are unpivoted; the
    measure name becomes the category.
    """
    cond = F.col(device_col) == device
    if mode is not None:
        cond = cond & (F.col(mode_col) == mode)
    present = [m for m in measures if m in df.columns]
    cells = F.array(*[
        F.struct(F.lit(m).alias("attribute"), F.col(m).cast("double").alias("value")) for m in present
    ])
    long = df.where(cond).select(F.inline(cells))
    return category_histogram(long, "attribute", "value", bins)
