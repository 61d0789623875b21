"""Stays as hourly rows, with gaps filled from earlier hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardqc.operators.timelines import HOUR_MICROS, carry_forward, start_of


def hourly_measures(readings: DataFrame, key: str, time: str, category: str, value: str, measures: list[str]) -> DataFrame:
    """(key, hour, readings, measures...): each measure's mean in every clock hour that has readings."""
    means = [F.avg(F.when(F.col(category) == m, F.col(value))).alias(m) for m in measures]
    return readings.groupBy(key, start_of(time, HOUR_MICROS).alias("hour")).agg(F.count("*").alias("readings"), *means)


def hourly_table(measured: DataFrame, states: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Every hour of a key from its first to its last measured one, with the latest known measures and state.

    `measured` comes from `hourly_measures`; it is read several times, so give a
    written table.  `states` are rows whose latest non-null `state` before the
    hour's end counts, the smallest of several at one time.
    """
    measures = measured.columns[3:]
    span = measured.groupBy(key).agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    hours = span.select(key, F.explode(F.sequence("a", "b", F.lit(HOUR_MICROS))).alias("hour"), F.lit(0).cast("long").alias("readings"))
    latest = F.min(F.struct((-F.unix_micros(time)).alias("latest"), F.col(state).alias("state")))["state"]
    known = states.where(F.col(state).isNotNull() & F.col(time).isNotNull())
    known = known.groupBy(key, start_of(time, HOUR_MICROS).alias("hour")).agg(latest.alias(state))
    # Each column has one value an hour at most, beside the zero readings of an hour without any.
    rows = measured.unionByName(hours, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    rows = rows.groupBy(key, "hour").agg(*(F.max(c).alias(c) for c in ("readings", *measures, state)))
    timed = rows.withColumn("hour", F.timestamp_micros("hour"))
    return carry_forward(timed, key, "hour", [*measures, state]).where("readings is not null")
