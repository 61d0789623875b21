"""Ranks by size within a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, groups: list[str], by: str) -> DataFrame:
    """Adds `position`: one plus the number of rows of the group with a larger `by`.

    Equal rows share a position and the next ones are skipped.  Only the
    different values of `by` are put in order, never a group's rows.  The
    group columns hold no NULL.
    """
    sizes = df.groupBy(*groups, by).agg(F.count("*").alias("__rows"))
    larger = Window.partitionBy(*groups).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select(*groups, by, (F.coalesce(F.sum("__rows").over(larger), F.lit(0)) + 1).cast("int").alias("position"))
    return df.join(places, [*groups, by]).select(*df.columns, "position")
