"""Stays as intervals: attaching the patient and finding overlapping stays.

Overlaps compare each stay with the next stay of the same patient.  A plain
window partitioned by patient would send every stay of a patient to one task,
and one patient (a long-running test encounter, say) can hold a large share
of all stays.  Instead rows are windowed by (patient, time bucket): each
bucket finds its in-bucket successor, the first row of every bucket is
collected as a small "head" table, and the last row of a bucket takes the head
of the patient's next non-empty bucket.  The result equals a per-patient
window, while the largest task is bounded by the busiest bucket, not the
busiest patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket: one day, in microseconds.
DAY_MICROS = 86_400 * 1_000_000

# Bucket for stays without a start time; they sort after every dated stay.
_NULL_START_BUCKET = 2**62

class ParentKeyError(ValueError):
    """The parent key cannot be attached."""


def attach_parent_key(df: DataFrame, parent: DataFrame | None, on: str = "hospitalization_id",
                      key: str = "patient_id", check: bool = True) -> DataFrame:
    """Adds `key` from `parent` by an exact left join on `on`, unless `df` already has it.

    Parent pairs are the distinct non-null (on, key) values, so repeated parent
    rows never multiply a row; NULL ids never match.  Adaptive execution
    broadcasts the pairs when they are small and splits a skewed stay
    otherwise.  With `check`, a missing parent, or a result in which no row got
    a key, raises ParentKeyError.
    """
    if key in df.columns:
        return df
    if parent is None or on not in parent.columns or key not in parent.columns:
        raise ParentKeyError(f"{key} is absent and no parent table provides it")
    pairs = (
        parent.where(F.col(on).isNotNull() & F.col(key).isNotNull())
        .select(on, F.col(key).cast("string").alias(key))
        .distinct()
    )
    joined = df.join(pairs, on, "left").select(*df.columns, key)
    if check and joined.where(F.col(key).isNotNull()).limit(1).count() == 0:
        raise ParentKeyError(f"no row could be given a {key} from the parent table")
    return joined


def interval_overlaps(
    df: DataFrame,
    entity: str = "patient_id",
    start: str = "in_dttm",
    end: str = "out_dttm",
    label: str = "location_name",
    category: str = "location_category",
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Stays that end after the same entity's next stay begins, in a different location.

    Rows are ordered per entity by start, end, label, category (NULLs last)
    and only adjacent rows are compared.  Touching stays and NULL times do
    not overlap; a NULL label differs from a non-null one, two NULLs are equal.
    """
    s, e, l, c = F.col(start), F.col(end), F.col(label), F.col(category)
    base = df.where(F.col(entity).isNotNull()).select(
        F.col(entity).alias("__p"),
        F.coalesce(F.floor(F.unix_micros(s) / F.lit(bucket_micros)), F.lit(_NULL_START_BUCKET)).alias("__b"),
        s.alias("__s"), e.alias("__e"), l.alias("__l"), c.alias("__c"),
    )
    order = [F.col(x).asc_nulls_last() for x in ("__s", "__e", "__l", "__c")]
    w = Window.partitionBy("__p", "__b").orderBy(*order)
    nxt = F.struct(F.col("__s").alias("s"), F.col("__l").alias("l"), F.col("__c").alias("c"))
    ranked = base.select(
        "*",
        F.lead(nxt).over(w).alias("__in_next"),
        F.row_number().over(w).alias("__rn"),
    )
    heads = ranked.where(F.col("__rn") == 1).select("__p", "__b", nxt.alias("__head"))
    wb = Window.partitionBy("__p").orderBy("__b")
    next_heads = heads.select("__p", "__b", F.lead("__head").over(wb).alias("__next_head"))
    paired = ranked.join(next_heads, ["__p", "__b"], "left").select(
        "*", F.coalesce(F.col("__in_next"), F.col("__next_head")).alias("__n")
    )
    hit = (F.col("__e") > F.col("__n.s")) & ~F.col("__l").eqNullSafe(F.col("__n.l"))
    return paired.where(F.coalesce(hit, F.lit(False))).select(
        F.col("__p").alias(entity),
        F.col("__l").alias(label),
        F.col("__c").alias(category),
        F.col("__n.l").alias(f"next_{label}"),
        F.col("__n.c").alias(f"next_{category}"),
        F.col("__s").alias(start),
        F.col("__e").alias(end),
        F.col("__n.s").alias(f"next_{start}"),
    )
