"""Cross-table integrity: orphan keys, events outside their stay, conflicting versions.

Child keys are pre-aggregated to (key, rows) before any join, so a key that
holds a large share of a table (a long-running test encounter, say) reaches
the join as one row per partition.  Timing checks need every event's time
and join events to one row per stay; adaptive execution splits a skewed stay
across tasks (skew-join handling) or broadcasts the stays when they are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """One row: rows, keyed_rows (non-null key) and orphan_rows (key absent from the parent)."""
    parent_key = parent_key or key
    per_key = child.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    parents = (parent.select(F.col(parent_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
               .withColumn("__found", F.lit(True)))
    matched = per_key.join(parents, "__k", "left")
    keyed = F.col("__k").isNotNull()
    return matched.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(keyed, F.col("__n"))), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.coalesce(F.sum(F.when(keyed & F.col("__found").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
    )


def stay_windows(stays: DataFrame, key: str = "hospitalization_id", start: str = "admission_dttm",
                 end: str = "discharge_dttm") -> DataFrame:
    """One row per stay: its earliest admission and latest discharge (NULL while open)."""
    return stays.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(start).alias("__start"),
        F.max(end).alias("__end"),
        F.count_if(F.col(end).isNull()).alias("__open_rows"),
    )


def events_outside_stay(events: DataFrame, time_col: str, windows: DataFrame, key: str = "hospitalization_id"
                        ) -> DataFrame:
    """One row: rows, matched_rows (stay found), before_admission and after_discharge counts.

    An event after discharge is one later than the stay's latest discharge;
    stays with an open copy have no end.  Untimed events count as neither.
    """
    # The windows are already dealt out by `key`.  Joining on a struct of it deals both sides
    # anew right before the join, which is what skew-join handling needs to split a hot stay.
    stay = F.struct(F.col(key).alias("key")).alias("__stay")
    joined = events.select(stay, F.col(time_col).alias("__t")).join(windows.select(stay, "__start", "__end", "__open_rows"), "__stay", "left")
    matched = F.col("__start").isNotNull() | F.col("__open_rows").isNotNull()
    closed = F.col("__open_rows") == 0
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(matched).cast("bigint").alias("matched_rows"),
        F.count_if(matched & (F.col("__t") < F.col("__start"))).cast("bigint").alias("before_admission"),
        F.count_if(matched & closed & (F.col("__t") > F.col("__end"))).cast("bigint").alias("after_discharge"),
    )


def end_before_start(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row: rows and rows whose end precedes their start."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(end) < F.col(start)).cast("bigint").alias("end_before_start"),
    )


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur in more than one distinct whole row, with their row and version counts.

    Exact repeats are one version; a key is conflicting only when its rows differ.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    versions = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("versions") > 1)
    )


def key_disagreements(df: DataFrame, key: str, attr: str, parent: DataFrame) -> DataFrame:
    """One row: rows, rows with a NULL `attr`, and rows whose `attr` differs from the parent's.

    The parent gives each `key` its distinct non-null `attr` values; a row
    disagrees when its value is not among them.  Rows whose key has no
    parent are counted as unmatched, not as disagreeing.
    """
    per_row = df.groupBy(F.col(key).alias("__k"), F.col(attr).alias("__a")).agg(F.count(F.lit(1)).alias("__n"))
    pairs = (parent.where(F.col(key).isNotNull() & F.col(attr).isNotNull())
             .select(F.col(key).alias("__k"), F.col(attr).alias("__a")).distinct())
    keys = pairs.select("__k").distinct().withColumn("__known", F.lit(True))
    joined = (per_row.join(keys, "__k", "left")
              .join(pairs.withColumn("__same", F.lit(True)), ["__k", "__a"], "left"))
    matched = F.col("__known").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__a").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(~matched, F.col("__n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(matched & F.col("__a").isNotNull() & F.col("__same").isNull(), F.col("__n"))),
                   F.lit(0)).cast("bigint").alias("disagreeing_rows"),
    )


def coverage_by_month(stays: DataFrame, events: dict[str, DataFrame], key: str = "hospitalization_id",
                      admission: str = "admission_dttm") -> DataFrame:
    """Per UTC month of admission and event table: stays, those with any rows, their percent and their rows.

    All event tables are reduced to rows per stay and table in one pass, so a
    stay with very many rows is one row by the time it meets its admission.
    Every month that has stays appears with every table.  Copies of a stay
    count once; stays without an admission time are left out.
    """
    names = list(events)
    keys = reduce(DataFrame.unionAll, [df.select(F.col(key).alias("__k"), F.lit(i).alias("__table")) for i, df in enumerate(events.values())])
    rows = keys.where("__k is not null").groupBy("__k").agg(*(F.count_if(F.col("__table") == i).alias(f"__n{i}") for i in range(len(names))))
    day = F.floor(F.unix_micros(F.min(admission)) / F.lit(86_400 * 1_000_000)).cast("int")
    admitted = stays.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k")).agg(F.trunc(F.date_from_unix_date(day), "month").alias("admission_month"))
    months = admitted.where("admission_month is not null").join(rows, "__k", "left").groupBy("admission_month").agg(
        F.count("*").alias("stays"), *(F.count_if(F.col(f"__n{i}") > 0).alias(f"__c{i}") for i in range(len(names))),
        *(F.coalesce(F.sum(f"__n{i}"), F.lit(0)).alias(f"__r{i}") for i in range(len(names))),
    )
    cells = F.array(*(F.struct(F.lit(n).alias("table_name"), F.col(f"__c{i}").alias("covered_stays"), F.col(f"__r{i}").alias("event_rows")) for i, n in enumerate(names)))
    return months.select("admission_month", "stays", F.inline(cells)).select(
        "admission_month", "table_name", "stays", "covered_stays", (F.col("covered_stays") * 100.0 / F.col("stays")).alias("covered_pct"), "event_rows"
    )
