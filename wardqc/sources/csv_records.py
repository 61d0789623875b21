"""CSV files with line breaks inside quoted values, read in parallel.

A line break ends a record only where the number of quotes before it is even.
Quotes are counted in every split of a file on their own; the sums of the
splits before it tell whether a split starts inside a value.  Only the lines
of records that do span several lines are then brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": True, "inferSchema": False, "mode": "PERMISSIVE", "escape": '"'}


def _quotes_are_odd(text: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2


def records(spark: SparkSession, path: str) -> DataFrame:
    """(record, is_header): the text of every record, whose quoted values may hold line breaks."""
    place = F.monotonically_increasing_id().alias("place")
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), place,
                         _quotes_are_odd("value").alias("odd"))
    in_file = Window.partitionBy("file").orderBy("split")
    splits = lines.groupBy("file", "split").agg(F.sum("odd").alias("n"))
    splits = splits.select("file", "split", (F.sum("n").over(in_file) - F.col("n")).alias("before_split"))
    in_split = Window.partitionBy("file", "split").orderBy("place")
    counted = lines.select("*", (F.sum("odd").over(in_split) - F.col("odd")).alias("in_split"),
                           ((F.col("split") == 0) & (F.row_number().over(in_split) == 1)).alias("is_header"))
    counted = counted.join(splits, ["file", "split"]).withColumn("before", F.col("before_split") + F.col("in_split"))
    whole = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    # Every other odd line opens a record, the next one closes it.
    parts = counted.where(~whole).groupBy("file", F.floor(F.col("before") / 2).alias("nth")).agg(
        F.array_sort(F.collect_list(F.struct("split", "place", "value"))).alias("lines"), F.max("is_header").alias("is_header"))
    joined = parts.select(F.array_join(F.col("lines.value"), "\n").alias("record"), "is_header")
    found = counted.where(whole).select(F.col("value").alias("record"), "is_header").unionAll(joined)
    return found.select(F.regexp_replace("record", r"\r\z", "").alias("record"), "is_header").where(~F.col("record").rlike(r"\A\s*\z"))


def is_standard(record: str) -> Column:
    """Whether quotes stand only around whole values, doubled inside them."""
    single = F.replace(record, F.lit('""'), F.lit(""))
    return ~F.regexp_replace(single, r'(\A|,)"[^"]*+"(?=,|\z)', "$1").contains('"')


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of CSV files with a header, as text.

    Files without line breaks inside values are read in splits as they are.
    Otherwise records are put together first.  Where quotes stand inside
    unquoted values, only reading a file from its start can tell what they
    mean; each such file is then one task.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if spark.read.text(path).where(_quotes_are_odd("value") == 1).isEmpty():
        return reader.csv(path)
    whole = reader.option("multiLine", True).csv(path)
    rows = records(spark, path)
    if not rows.where(~is_standard("record")).isEmpty():
        return whole
    fields = ", ".join(f"c{i} string" for i in range(len(whole.columns)))
    parsed = F.from_csv("record", F.lit(fields), {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"})
    return rows.where(~F.col("is_header")).select(parsed.alias("r")).select("r.*").toDF(*(c.removesuffix("\r") for c in whole.columns))
