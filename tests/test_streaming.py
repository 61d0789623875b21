import os

from pyspark.sql import functions as F

from wardqc.operators import profile, ranges, stats
from wardqc.streaming import jobs


def split_files(spark, odd, tmp_path, name, parts=4):
    staged = tmp_path / f"{name}_parts"
    spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(parts).write.parquet(str(staged))
    return sorted(p for p in staged.iterdir() if p.name.endswith(".parquet"))


def arrive(files, folder):
    folder.mkdir(exist_ok=True)
    for f in files:
        os.link(f, folder / f.name)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_masking_stream_restarts_without_loss_or_repeats(spark, odd, tmp_path):
    files = split_files(spark, odd, tmp_path, "vitals")
    src, sink, ckpt = tmp_path / "src", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    rules = spark.read.parquet(os.path.join(odd, "outlier_thresholds.parquet"))
    arrive(files[:2], src)
    jobs.run_to_end(jobs.mask_vitals_stream(spark, str(src), rules, sink, ckpt))
    arrive(files[2:], src)
    jobs.run_to_end(jobs.mask_vitals_stream(spark, str(src), rules, sink, ckpt))
    batch = ranges.mask_outliers_long(spark.read.parquet(os.path.join(odd, "vitals.parquet")),
                                      ranges.rule_limits(rules, "vitals"), "vital_category", "vital_value")
    assert multiset(spark.read.parquet(sink)) == multiset(batch)


def test_duplicate_and_total_streams_restart(spark, odd, tmp_path):
    files = split_files(spark, odd, tmp_path, "vitals")
    src = tmp_path / "src"
    rules = spark.read.parquet(os.path.join(odd, "outlier_thresholds.parquet"))
    dup_out, dup_ck = str(tmp_path / "dup"), str(tmp_path / "dup_ck")
    tot_out, tot_ck = str(tmp_path / "tot"), str(tmp_path / "tot_ck")
    for chunk in (files[:1], files[1:]):
        arrive(chunk, src)
        jobs.run_to_end(jobs.vitals_duplicate_increments_stream(spark, str(src), dup_out, dup_ck))
        jobs.run_to_end(jobs.vital_outlier_totals_stream(spark, str(src), rules, tot_out, tot_ck))
    vitals = spark.read.parquet(os.path.join(odd, "vitals.parquet"))
    assert tuple(jobs.duplicate_totals(spark, dup_out).first()) == tuple(profile.duplicate_count(vitals).first())
    want = ranges.outlier_totals_long(vitals, ranges.rule_limits(rules, "vitals"), "vital_category", "vital_value")
    assert tuple(spark.read.parquet(tot_out).first()) == tuple(want.first())


def test_labs_stream_extracts_every_row(spark, odd, tmp_path):
    files = split_files(spark, odd, tmp_path, "labs", parts=2)
    src = tmp_path / "src"
    arrive(files, src)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ck")
    jobs.run_to_end(jobs.labs_numeric_stream(spark, str(src), sink, ckpt))
    out = spark.read.parquet(sink)
    assert out.count() == spark.read.parquet(os.path.join(odd, "labs.parquet")).count()
    assert out.where(F.col("lab_value").startswith("-") & (F.col("lab_value_numeric") < 0)).count() == 0


def test_category_summary_stream_updates_its_state_once_a_batch(spark, odd, tmp_path):
    files = split_files(spark, odd, tmp_path, "vitals")
    src, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    vitals = spark.read.parquet(os.path.join(odd, "vitals.parquet"))
    for chunk, arrived in ((files[:1], files[:1]), (files[1:], files)):
        arrive(chunk, src)
        query = jobs.vital_category_summary_stream(spark, str(src), out, ckpt)
        jobs.run_to_end(query)
        # Small files that wait together are one batch.
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
        rows = spark.read.parquet(*map(str, arrived))
        pairs = rows.select("vital_category", F.nanvl("vital_value", F.lit(None).cast("double"))).distinct().count()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == pairs
    want = stats.category_summary(vitals, "vital_category", "vital_value")
    rounded = [F.round(c, 9) if t == "double" else F.col(c) for c, t in want.dtypes]
    assert multiset(spark.read.parquet(out).select(rounded)) == multiset(want.select(rounded))


def test_a_backlog_is_read_in_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "LEAST_BYTES", 1)
    src, seen = str(tmp_path / "src"), []
    spark.range(4000).repartition(40).write.parquet(src)
    query = jobs.read_stream(spark, src, None).writeStream.option("checkpointLocation", str(tmp_path / "ckpt"))
    jobs.run_to_end(query.foreachBatch(lambda batch, i: seen.append(batch.count())).trigger(availableNow=True).start())
    assert sum(seen) == 4000 and 3 <= len(seen) <= 8
