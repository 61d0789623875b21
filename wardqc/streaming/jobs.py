"""Structured Streaming versions of the row-level and running checks.

Tables arrive as files; rows may be days late and repeats may arrive at any
time, so no watermark drops anything.  Every query keeps its progress in a
checkpoint folder, and every sink is idempotent per micro-batch, so a query
stopped at any point restarts from its checkpoint without losing or
repeating rows:

* row-level jobs (masking, numeric extraction) append to a Parquet file
  sink, which commits each batch exactly once;
* running totals and the category summary are streaming aggregations whose
  state lives in the checkpoint's state store; each batch overwrites the
  small result table with the current aggregate;
* `files_per_trigger` bounds each micro-batch (one file keeps strict file
  order; raise it for large backlogs); where it is None, a backlog is taken in
  batches of a fixed share of the source, still in file order, because each
  batch also costs time that depends on everything that arrived before;
* the duplicate count appends each batch's distinct-row counts under its
  batch id (overwriting a replayed batch), and the final count is one
  aggregation over those increments, so a repeat counts however late it
  arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardqc.functions.values import extract_first_number
from wardqc.operators import ranges, stats
from wardqc.session import join_path
from wardqc.sources.sinks import WorkTables

DUPLICATE_INCREMENT_SCHEMA_COLUMN = "__copies"
#: Without a number of files, a batch holds this share of the source's bytes, and this many bytes at least.
BACKLOG_SHARE, LEAST_BYTES = 1 / 4, 16 << 20


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A Parquet table as a stream, in file order.

    `path` is a folder of arriving files, or one file: then its folder is
    watched for files of that name only.  Without `files_per_trigger` the size
    of a batch follows the size that the source has now, so that the number of
    batches stays small however many files wait.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", max(LEAST_BYTES, int(_size(spark, path) * BACKLOG_SHARE)))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_dir(spark: SparkSession, path: str) -> bool:
    files, p = _file_system(spark, path)
    return bool(files.getFileStatus(p).isDirectory())


def _size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder."""
    files, p = _file_system(spark, path)
    return files.getContentSummary(p).getLength()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def mask_vitals_stream(spark: SparkSession, source: str, rules: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Masks vital values outside their category's range and appends rows to `sink`."""
    limits = ranges.rule_limits(rules, "vitals")
    rows = read_stream(spark, source, files_per_trigger)
    masked = ranges.mask_outliers_long(rows, limits, "vital_category", "vital_value")
    w = masked.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).outputMode("append").start()


def labs_numeric_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Adds lab_value_numeric (first unsigned decimal in the text) and appends rows to `sink`."""
    labs = read_stream(spark, source, files_per_trigger)
    typed = labs.withColumn("lab_value_numeric", extract_first_number(F.col("lab_value")))
    w = typed.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).outputMode("append").start()


def _overwrite_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(target)
    return write


def vital_outlier_totals_stream(spark: SparkSession, source: str, rules: DataFrame, target: str, checkpoint: str,
                                available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Keeps (total_rows, outlier_count, outlier_ratio) of all arrived vitals in `target`."""
    limits = ranges.rule_limits(rules, "vitals")
    rows = read_stream(spark, source, files_per_trigger)
    totals = ranges.outlier_totals_long(rows, limits, "vital_category", "vital_value")
    w = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_each_batch(target)))
    return (w.trigger(availableNow=True) if available_now else w).start()


def vital_category_summary_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                  available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the per-category vital summary of all arrived rows in `target`.

    The stream's state is the count of every distinct (category, value) pair,
    spread over the state store's partitions; each batch computes the summary
    from those counts exactly as the batch job does and rewrites the table.
    """
    v = F.nanvl(F.col("vital_value"), F.lit(None).cast("double"))
    rows = read_stream(spark, source, files_per_trigger).select(F.col("vital_category").alias("category"),
                                                                "vital_value")
    counts = stats.value_counts(rows, ["category"], v)
    work = WorkTables(spark, "vital-value-counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The summary reads the counts several times; without a written table, each time would update the stream's state anew.
        written = work.write(batch, f"batch-{batch_id}")
        grouped = stats.summary_from_counts(written, ["category"])
        stats.finish_category_summary(grouped).write.mode("overwrite").parquet(target)
        work.drop(f"batch-{batch_id}")

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w).start()


def vitals_duplicate_increments_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                                       available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Appends each batch's (row, copies) counts under `target/batch_id=<id>`."""
    stream = read_stream(spark, source, files_per_trigger)
    cols = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias(DUPLICATE_INCREMENT_SCHEMA_COLUMN))
        counts.write.mode("overwrite").parquet(join_path(target, f"batch_id={batch_id}"))

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w).start()


def duplicate_totals(spark: SparkSession, target: str) -> DataFrame:
    """rows and duplicate_rows over all increments written so far."""
    inc = spark.read.parquet(target)
    columns = [c for c in inc.columns if c not in (DUPLICATE_INCREMENT_SCHEMA_COLUMN, "batch_id")]
    per_row = inc.groupBy(*columns).agg(F.sum(DUPLICATE_INCREMENT_SCHEMA_COLUMN).alias("__n"))
    return per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and surfaces its failure."""
    _run(query)
