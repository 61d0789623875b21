"""Events of a key in order of time: values carried forward, as-of joins and periods of one state.

A window over all events of a key would put them into one task, and one stay
may hold a large share of a table.  Events are therefore ordered within each
key and day; one row for each day carries what later days need.  The largest
task is then bounded by the busiest day.  Keys are never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def start_of(time: str, micros: int) -> Column:
    """Start of the span of `micros` that holds the time, counted from 1970 in UTC, in microseconds."""
    at = F.unix_micros(time)
    return at - F.pmod(at, F.lit(micros))


def _with_day(rows: DataFrame, time: str) -> DataFrame:
    # Rows without a time come before all others.
    return rows.withColumn("__day", F.coalesce(start_of(time, DAY_MICROS), F.lit(-(2**63)).cast("long")))


def carry_forward(rows: DataFrame, key: str, time: str, values: list[str], ties: tuple[str, ...] = ()) -> DataFrame:
    """`rows` with each of `values` replaced by its latest non-null value up to and including the row.

    A key's rows are ordered by `time`, then by `ties`, NULL first.  A value is
    NULL before the first that is known.
    """
    order = [F.col(c) for c in (time, *ties)]
    dated = _with_day(rows, time)
    today = Window.partitionBy(key, "__day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    ends = dated.groupBy(key, "__day").agg(
        *(F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(v) for v in values))
    before = ends.select(key, "__day", *(F.last(v, ignorenulls=True).over(earlier).alias(f"__before_{v}") for v in values))
    latest = dated.select("*", *(F.last(v, ignorenulls=True).over(today).alias(f"__today_{v}") for v in values))
    return latest.join(before, [key, "__day"]).select(
        *(F.coalesce(f"__today_{c}", f"__before_{c}").alias(c) if c in values else F.col(c) for c in rows.columns))


def latest_before(events: DataFrame, readings: DataFrame, key: str, time: str, read_at: str, value: str) -> DataFrame:
    """`events` with `value`: that of the same key's latest reading at or before the event.

    Of several readings at one time the largest counts; NULL values and
    readings without a time are passed over.  Every event is kept once; `value`
    is NULL where nothing was read before, or where the event has no time.
    """
    own = F.struct(*events.columns)
    kind = events.select(own.alias("e")).schema["e"].dataType
    known = readings.where(F.col(value).isNotNull() & F.col(read_at).isNotNull())
    known = known.select(key, F.col(read_at).alias("at"), F.lit(False).alias("is_event"), F.col(value).alias("value"),
                         F.lit(None).cast(kind).alias("event"))
    asked = events.select(key, F.col(time).alias("at"), F.lit(True).alias("is_event"),
                          F.lit(None).cast(readings.schema[value].dataType).alias("value"), own.alias("event"))
    carried = carry_forward(known.unionAll(asked), key, "at", ["value"], ("is_event", "value"))
    return carried.where("is_event").select("event.*", F.col("value").alias(value))


def state_periods(rows: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """The longest runs of successive times of a key with the same state.

    Rows with a NULL time or state are left out; of several states at one time
    the smallest counts.  Returns (key, state, start, end, times): a period
    ends where the key's next one starts, the last one at its own last time.
    """
    known = rows.where(F.col(state).isNotNull() & F.col(time).isNotNull())
    charted = _with_day(known.groupBy(key, F.col(time).alias("start")).agg(F.min(state).alias("state")), "start")
    today = Window.partitionBy(key, "__day").orderBy("start")
    whole = Window.partitionBy(key)
    in_days = whole.orderBy("__day")

    days = charted.groupBy(key, "__day").agg(
        F.count("*").alias("n"), F.max_by("state", "start").alias("state"), F.max("start").alias("last"))
    days = days.select(
        key, "__day", F.lag("state").over(in_days).alias("state_before"), (F.sum("n").over(in_days) - F.col("n")).alias("n_before"),
        F.struct(F.max("last").over(whole).alias("start"), (F.sum("n").over(whole) + 1).alias("place")).alias("close"))
    placed = charted.select("*", F.lag("state").over(today).alias("state_today"), F.row_number().over(today).alias("n_today"))
    placed = placed.join(days, [key, "__day"])
    begins = placed.where(~F.col("state").eqNullSafe(F.coalesce("state_today", "state_before"))).select(
        key, "__day", "state", "start", (F.col("n_today") + F.col("n_before")).alias("place"), "close")

    here = F.struct("start", "place")
    firsts = begins.groupBy(key, "__day").agg(F.min(here).alias("first"))
    firsts = firsts.select(key, "__day", F.lead("first").over(in_days).alias("next_day"))
    followed = begins.select("*", F.lead(here).over(today).alias("next_today")).join(firsts, [key, "__day"])
    following = F.coalesce("next_today", "next_day", "close")
    return followed.select(key, "state", "start", following["start"].alias("end"), (following["place"] - F.col("place")).alias("times"))
