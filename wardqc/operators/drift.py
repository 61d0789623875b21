"""How far the distribution of a measurement moves from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which each comparison's values are split, so that no task holds all of them.
VALUE_RANGES = 1024


def quarter_start(time: str) -> Column:
    """First day of the UTC calendar quarter, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400 * 1_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "quarter")


def largest_share_distance(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per group the largest difference between two running shares (the Kolmogorov-Smirnov distance).

    `counts` has one row for each group and value `v`, with `n` and
    `previous_n`, how often it occurs on either side.  Values are summed up in
    ranges; the totals of the lower ranges are added to each.  Returns
    (groups..., n, previous_n, distance).
    """
    # Fourth roots keep a few extreme readings from stretching the ranges, and keep the order.
    place = F.signum("v") * F.sqrt(F.sqrt(F.abs("v")))
    edges = counts.groupBy(*groups).agg(F.min(place).alias("least"), F.max(place).alias("most"))
    share = F.try_divide(place - F.col("least"), F.col("most") - F.col("least"))
    part = F.coalesce(F.when(~F.isnan(share), F.least(F.floor(share * VALUE_RANGES), F.lit(VALUE_RANGES - 1))), F.lit(VALUE_RANGES - 1))
    ranged = counts.join(edges, groups).select(*groups, part.cast("int").alias("part"), "v", "n", "previous_n")

    totals = ranged.groupBy(*groups, "part").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
    whole = Window.partitionBy(*groups)
    below = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *groups, "part", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("n", "previous_n")),
        *(F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "previous_n")),
    )
    upto = Window.partitionBy(*groups, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select(*groups, "part", *(F.sum(c).over(upto).alias(c) for c in ("n", "previous_n")))

    def running(c: str) -> Column:
        return (F.col(c) + F.col(f"{c}_below")) / F.col(f"{c}_all")

    distance = F.abs(running("n") - running("previous_n"))
    return summed.join(before, [*groups, "part"]).groupBy(*groups).agg(
        F.max("n_all").alias("n"), F.max("previous_n_all").alias("previous_n"), F.max(distance).alias("distance")
    )


def drift_by_quarter(values: DataFrame, groups: list[str]) -> DataFrame:
    """Each quarter of a group against its nearest earlier quarter that has values.

    `values` has the group columns, `quarter` and `value`, none of them NULL.
    Returns (groups..., quarter, previous_quarter, n, previous_n, distance);
    a group's first quarter has no row.
    """
    counts = values.groupBy(*groups, "quarter", F.col("value").alias("v")).agg(F.count("*").alias("c"))
    in_time = Window.partitionBy(*groups).orderBy("quarter")
    known = counts.select(*groups, "quarter").distinct()
    known = known.select(*groups, "quarter", F.lag("quarter").over(in_time).alias("earlier"), F.lead("quarter").over(in_time).alias("later"))
    # Every count takes part twice: in its own quarter, and as the past of the next one.
    zero = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.when(F.col("earlier").isNotNull(), F.col("quarter")).alias("quarter"), F.col("earlier").alias("previous_quarter"), F.col("c").alias("n"), zero.alias("previous_n")),
        F.struct(F.col("later").alias("quarter"), F.when(F.col("later").isNotNull(), F.col("quarter")).alias("previous_quarter"), zero.alias("n"), F.col("c").alias("previous_n")),
    )
    compared = [*groups, "quarter", "previous_quarter"]
    paired = counts.join(known, [*groups, "quarter"]).select(*groups, "v", F.inline(sides)).where("quarter is not null")
    paired = paired.groupBy(*compared, "v").agg(F.sum("n").alias("n"), F.sum("previous_n").alias("previous_n"))
    return largest_share_distance(paired, compared)
