import datetime as dt

from pyspark.sql import functions as F

from wardqc.operators import integrity

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def h(x):
    return None if x is None else T0 + dt.timedelta(hours=x)


def test_orphans_count_rows_and_ignore_null_keys(spark):
    child = spark.createDataFrame([("h1",)] * 50 + [("h9",), ("h9",), (None,)], "hospitalization_id string")
    parent = spark.createDataFrame([("h1",), ("h1",), ("h2",)], "hospitalization_id string")
    got = integrity.orphan_rows(child, "hospitalization_id", parent).first()
    assert tuple(got) == (53, 52, 2)


def test_events_outside_stay(spark):
    stays = spark.createDataFrame(
        [("s1", h(0), h(10)), ("s1", h(0), h(10)), ("s2", h(0), None), ("s3", h(5), h(1))],
        "hospitalization_id string, admission_dttm timestamp, discharge_dttm timestamp",
    )
    events = spark.createDataFrame(
        [("s1", h(-1)), ("s1", h(5)), ("s1", h(11)), ("s2", h(100)), ("s9", h(1)), ("s1", None)],
        "hospitalization_id string, t timestamp",
    )
    got = integrity.events_outside_stay(events, "t", integrity.stay_windows(stays)).first()
    assert tuple(got) == (6, 5, 1, 1)
    assert tuple(integrity.end_before_start(stays, "admission_dttm", "discharge_dttm").first()) == (4, 1)


def test_hot_stay_is_split_over_tasks(spark):
    """One stay holds nearly all events; without broadcasting, its part of the join becomes several tasks."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        stay = F.when(F.col("id") % 50 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id")))
        hour = F.timestamp_seconds(F.col("id"))
        events = spark.range(0, 200_000, 1, 8).select(stay.alias("hospitalization_id"), hour.alias("t"))
        stays = events.groupBy("hospitalization_id").agg(F.min("t").alias("admission_dttm"), F.min("t").alias("discharge_dttm"))
        result = integrity.events_outside_stay(events, "t", integrity.stay_windows(stays))
        assert tuple(result.collect()[0]) == (200_000, 200_000, 0, 195_999)
        plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_conflicting_versions_ignore_exact_repeats(spark):
    df = spark.createDataFrame([("p1", "a"), ("p1", "a"), ("p2", "a"), ("p2", "b"), ("p3", None), ("p3", None)],
                               "patient_id string, race_name string")
    got = [tuple(r) for r in integrity.conflicting_versions(df, "patient_id").collect()]
    assert got == [("p2", 2, 2)]
