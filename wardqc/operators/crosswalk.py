"""Standard labels for site labels, derived from how the rows are labelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardqc.operators.profile import name_category_pairs, q


def normal_label(label: Column) -> Column:
    """A label in lower case, each run of spaces, tabs and line breaks as one space, none at either end."""
    return F.trim(F.regexp_replace(F.lower(label), "[ \t\r\n]+", " "))


def label_crosswalk(df: DataFrame) -> DataFrame:
    """Per name column and label the standard label that most of its rows carry.

    Returns (name_column, label, category, label_rows, agreeing_rows,
    conflicting_rows, unmapped_rows).  Labels that differ only in case or white
    space are one; categories compare exactly, ties going to the smallest.
    Rows without a name are left out.  The counts are reduced to one row per
    label and category before the choice, so a frequent label costs no more
    than a rare one.
    """
    cells = [F.struct(F.lit(n).alias("name_column"), q(n).cast("string").alias("name"), q(c).cast("string").alias("category"))
             for n, c in name_category_pairs(df.columns)]
    if not cells:
        cells = [F.struct(*(F.lit(None).cast("string").alias(c) for c in ("name_column", "name", "category")))]
    named = df.select(F.inline(F.filter(F.array(*cells), lambda x: x["name"].isNotNull())))
    counts = named.groupBy("name_column", "name", "category").agg(F.count("*").alias("n"))
    counts = counts.groupBy("name_column", normal_label(F.col("name")).alias("label"), "category").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("less"), "category")))
    unmapped = F.sum(F.when(F.col("category").isNull(), F.col("n")).otherwise(0))
    chosen = counts.groupBy("name_column", "label").agg(best.alias("best"), F.sum("n").alias("label_rows"), unmapped.alias("unmapped_rows"))
    agreeing = F.coalesce(-F.col("best.less"), F.lit(0))
    return chosen.select(
        "name_column", "label", "best.category", "label_rows", agreeing.alias("agreeing_rows"),
        (F.col("label_rows") - agreeing - F.col("unmapped_rows")).alias("conflicting_rows"), "unmapped_rows",
    )
