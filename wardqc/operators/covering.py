"""The stay in which an event happened: an as-of join with intervals that may overlap.

Events and intervals meet by key and day, so one key with very many rows is
spread over as many tasks as it has days.  An interval that covers a whole day
can only matter there if no later one covers it too, so one of those is kept
for each day, however many stay open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(DAY_MICROS)).cast("int")


def latest_covering(events: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str,
                    carried: list[str]) -> DataFrame:
    """`events` with `covering`: the `carried` values of the interval of the same key that covers the event's time.

    An interval covers its start but not its end; without an end it stays open,
    without a start it covers nothing.  Of several, the one that started last
    counts, then the smallest carried values, NULL last.  `covering` is NULL
    where no interval covers the event.  Every event is kept once.
    """
    at = F.unix_micros(time)
    days = events.withColumn("__day", _day(at))
    seen = days.groupBy(key).agg(F.min("__day").alias("__first"), F.max("__day").alias("__last"))
    begins, ends = F.unix_micros(start), F.unix_micros(end)
    spans = intervals.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    order = [(-begins).alias("latest")]
    for i, c in enumerate(carried):
        order += [F.col(c).isNull().alias(f"none{i}"), F.col(c).alias(f"value{i}")]
    spans = spans.select(key, _day(begins).alias("__from"), _day(ends).alias("__to"), F.struct(*order, ends.alias("ends")).alias("__span"))
    spans = spans.join(seen, key).select(
        key, "__from", "__to", "__span", F.greatest("__from", "__first").alias("__a"), F.least(F.coalesce("__to", "__last"), "__last").alias("__b")
    )
    daily = spans.where("__a <= __b").select(key, "__from", "__to", "__span", F.explode(F.sequence("__a", "__b")).alias("__day"))
    whole = (F.col("__day") > F.col("__from")) & (F.col("__to").isNull() | (F.col("__day") < F.col("__to")))
    known = daily.groupBy(key, "__day").agg(
        F.collect_set(F.when(~whole, F.col("__span"))).alias("__some"), F.min(F.when(whole, F.col("__span"))).alias("__whole")
    )
    spans_of_day = F.array_sort(F.array_compact(F.array_append("__some", F.col("__whole"))))
    covers = F.filter("__spans", lambda s: (-s["latest"] <= at) & (s["ends"].isNull() | (at < s["ends"])))
    found = days.join(known.select(key, "__day", spans_of_day.alias("__spans")), [key, "__day"], "left")
    best = F.try_element_at(covers, F.lit(1))
    values = F.struct(*(best[f"value{i}"].alias(c) for i, c in enumerate(carried)))
    return found.select(*events.columns, F.when(best.isNotNull(), values).alias("covering"))
