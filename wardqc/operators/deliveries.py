"""Two deliveries of the same table compared row by row, copies included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side(df: DataFrame, former: int) -> DataFrame:
    return df.select("*", F.lit(former).alias("__former"), F.lit(1 - former).alias("__new"))


def row_changes(former: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that occur more often in one delivery, with `change` ('removed' or 'added') and `copies`, by how many.

    All columns are compared exactly, NULL equal to NULL and NaN to NaN; a
    column that one delivery lacks is NULL there.
    """
    both = _side(former, 1).unionByName(_side(new, 0), allowMissingColumns=True)
    columns = [c for c in both.columns if c not in ("__former", "__new")]
    counts = both.groupBy(*columns).agg((F.sum("__new") - F.sum("__former")).alias("more"))
    return counts.where("more <> 0").select(
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), F.abs("more").alias("copies"), *columns)


def change_counts(former: DataFrame, new: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """One row: rows of each delivery, rows removed and added, and keys removed, added and changed."""
    seen = _side(former.select(key), 1).unionAll(_side(new.select(key), 0))
    seen = seen.groupBy(key).agg(F.sum("__former").alias("former"), F.sum("__new").alias("new"))
    moved = changes.groupBy(F.col(key).alias("__key")).agg(
        *(F.sum(F.when(F.col("change") == c, F.col("copies")).otherwise(0)).alias(c) for c in ("removed", "added")))
    named, gone, fresh = F.col(key).isNotNull(), F.col("new") == 0, F.col("former") == 0
    differs = F.col("removed").isNotNull()

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_rows")

    return seen.join(moved, F.col(key).eqNullSafe(F.col("__key")), "left").agg(
        total("former"), total("new"), total("removed"), total("added"), F.count_if(named & gone).alias("removed_ids"),
        F.count_if(named & fresh).alias("added_ids"), F.count_if(named & ~gone & ~fresh & differs).alias("changed_ids"))
