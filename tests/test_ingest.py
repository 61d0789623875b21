"""The ingest stream over several files: late repeats, restarts and a batch that is run again."""

import datetime as dt

from wardqc.session import join_path, run_dir
from wardqc.streaming import ingest, jobs

SCHEMA = "hospitalization_id string, recorded_dttm timestamp, vital_category string, vital_value double"
NAN = float("nan")


def row(stay, month, category, value):
    return (stay, dt.datetime(2024, month, 1), category, value)


def test_each_row_is_kept_once_over_restarts(spark):
    base = run_dir(spark, "ingest-test")
    source, table, quarantine, checkpoint = (join_path(base, n) for n in ("source", "table", "quarantine", "checkpoint"))
    stays = spark.createDataFrame([("a",), ("a",)], "hospitalization_id string")
    good, late, other = row("a", 1, "sbp", 1.0), row("a", 2, "SBP", 999.0), row("a", 1, "sbp", 2.0)
    bad = [row("b", 1, None, 1.0), row("a", 1, None, None), row("a", 1, "sbp", NAN), row("a", 1, "sbp", None)]

    def arrive(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.run_to_end(ingest.ingest_vitals_stream(spark, source, stays, table, quarantine, checkpoint))

    def read(path, more=""):
        return [tuple(r)[:-2] for r in ingest.read_ingested(spark, path, SCHEMA + more).collect()]

    arrive([good, good])
    assert read(table) == [good] and read(quarantine) == []
    arrive([late, *bad, good])
    arrive([*bad, late, other, good])
    assert sorted(read(table)) == sorted([good, late, other])
    assert sorted(r[-1] for r in read(quarantine, ", reason string")) == ["no_category", "no_value", "no_value", "unknown_stay"]


def test_a_backlog_of_small_files_is_loaded_at_once(spark):
    base = run_dir(spark, "ingest-backlog")
    source, table, quarantine, checkpoint = (join_path(base, n) for n in ("source", "table", "quarantine", "checkpoint"))
    stays = spark.createDataFrame([("a",)], "hospitalization_id string")
    rows = [row("a", 1 + k % 2, "sbp", float(k % 20)) for k in range(60)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(source)
    jobs.run_to_end(ingest.ingest_vitals_stream(spark, source, stays, table, quarantine, checkpoint))
    loaded = ingest.read_ingested(spark, table, SCHEMA)
    assert loaded.select("batch_id").distinct().count() == 1
    assert sorted(tuple(r)[:-2] for r in loaded.collect()) == sorted(set(rows))
