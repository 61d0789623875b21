"""Streaming jobs over a data-set folder: run to the end of the arrived files, return the result.

Each job streams ``<folder>/<table>.parquet`` with its checkpoint and sink in a
new folder under the session's shared checkpoint folder, waits until every
arrived file is processed, and returns the written result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from wardqc import contracts as K
from wardqc.session import join_path, run_dir
from wardqc.sources import tables
from wardqc.streaming import ingest, jobs


def _paths(spark, label):
    base = run_dir(spark, label)
    return join_path(base, "out"), join_path(base, "checkpoint")


def _source(folder, name):
    return tables.table_paths(folder, [name])[0]


def _rules(spark, folder):
    return spark.read.parquet(_source(folder, K.RULES_TABLE))


def stream_vitals_masking(spark, folder):
    sink, ckpt = _paths(spark, "stream-vitals-masking")
    jobs.run_to_end(jobs.mask_vitals_stream(spark, _source(folder, "vitals"), _rules(spark, folder), sink, ckpt))
    return spark.read.parquet(sink)


def stream_labs_numeric(spark, folder):
    sink, ckpt = _paths(spark, "stream-labs-numeric")
    jobs.run_to_end(jobs.labs_numeric_stream(spark, _source(folder, "labs"), sink, ckpt))
    return spark.read.parquet(sink)


def stream_vital_outlier_totals(spark, folder):
    sink, ckpt = _paths(spark, "stream-vital-outlier-totals")
    jobs.run_to_end(jobs.vital_outlier_totals_stream(spark, _source(folder, "vitals"), _rules(spark, folder),
                                                     sink, ckpt))
    return spark.read.parquet(sink)


def stream_vital_category_summary(spark, folder):
    sink, ckpt = _paths(spark, "stream-vital-summary")
    jobs.run_to_end(jobs.vital_category_summary_stream(spark, _source(folder, "vitals"), sink, ckpt))
    return spark.read.parquet(sink)


def stream_vitals_duplicate_count(spark, folder):
    sink, ckpt = _paths(spark, "stream-vitals-duplicates")
    jobs.run_to_end(jobs.vitals_duplicate_increments_stream(spark, _source(folder, "vitals"), sink, ckpt))
    return jobs.duplicate_totals(spark, sink)


def stream_vitals_ingest(spark, folder, out_dir: str | None = None):
    """Loads arriving vitals once each and sets unusable rows aside; with the same `out_dir` it goes on where it stopped."""
    base = out_dir or run_dir(spark, "stream-vitals-ingest")
    table, quarantine = join_path(base, "vitals"), join_path(base, "quarantine")
    stays = spark.read.parquet(_source(folder, "hospitalization"))
    query = ingest.ingest_vitals_stream(spark, _source(folder, "vitals"), stays, table, quarantine, join_path(base, "checkpoint"))
    jobs.run_to_end(query)
    fields = spark.read.parquet(_source(folder, "vitals")).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    loaded = ingest.read_ingested(spark, table, columns).select(*fields.names, F.lit(None).cast("string").alias("reason"))
    return loaded.unionAll(ingest.read_ingested(spark, quarantine, f"{columns}, reason string").select(*fields.names, "reason"))
