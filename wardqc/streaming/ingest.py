"""Arriving vital signs loaded once each, unusable rows set aside with a reason.

A repeat may arrive at any time, so nothing may be forgotten.  The loaded and
set-aside rows themselves are the memory: a batch is compared with the months
that it touches, instead of keeping every row in the stream's state as well.
Each batch writes to folders of its own number, which a repeated batch
overwrites, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardqc.session import join_path
from wardqc.streaming.jobs import read_stream

# Columns by which the folders are laid out.
LAYOUT = "batch_id long, month string"


def set_aside_reason(rows: DataFrame, stays: DataFrame) -> DataFrame:
    """Adds `reason`, the first that makes a row unusable: unknown_stay, no_category, no_value; else NULL."""
    known = stays.select("hospitalization_id").distinct().withColumn("__known", F.lit(True))
    no_value = F.col("vital_value").isNull() | F.isnan("vital_value")
    reason = F.when(F.col("__known").isNull(), "unknown_stay").when(F.col("vital_category").isNull(), "no_category").when(no_value, "no_value")
    return rows.join(known, "hospitalization_id", "left").select(*rows.columns, reason.alias("reason"))


def read_ingested(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The loaded or set-aside rows written so far, with the layout's columns."""
    return spark.read.schema(f"{columns}, {LAYOUT}").parquet(path)


def ingest_vitals_stream(spark: SparkSession, source: str, stays: DataFrame, table: str, quarantine: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends each distinct arriving row to `table`, or with its reason to `quarantine`.

    Rows are equal if all columns are, NULL equal to NULL and NaN to NaN.
    """
    stream = read_stream(spark, source, files_per_trigger)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)
    month = F.coalesce(F.date_format("recorded_dttm", "yyyy-MM"), F.lit("none"))

    def save(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("month").parquet(join_path(path, f"batch_id={batch_id}"))

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumns({"month": month, "batch_id": F.lit(batch_id).cast("long")})
        if batch_id > 0:
            months = [r["month"] for r in rows.select("month").distinct().collect()]
            for path in (table, quarantine):
                earlier = read_ingested(session, path, columns).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
                rows = rows.unionByName(earlier)
        # One grouping finds repeats within the batch and rows that an earlier batch brought.
        first = rows.groupBy(*stream.columns, "month").agg(F.min("batch_id").alias("batch_id"))
        new = first.where(F.col("batch_id") == batch_id).drop("batch_id")
        # Rows of a month lie together, so that each month gets few files.
        judged = set_aside_reason(new, stays).hint("rebalance", "month").persist()
        try:
            save(judged.where("reason is null").drop("reason"), table, batch_id)
            save(judged.where("reason is not null"), quarantine, batch_id)
        finally:
            judged.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return (w.trigger(availableNow=True) if available_now else w).start()
