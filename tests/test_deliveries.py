"""Deliveries that differ in copies, values, columns and tables."""

from wardqc.plans.deliveries import compare_deliveries
from wardqc.session import join_path, run_dir

NAN = float("nan")


def test_every_kind_of_change_is_counted_and_written(spark):
    schema = "hospitalization_id string, x double"
    former = [("same", 1.0), ("same", NAN), ("same", None), ("copies", 1.0), ("copies", 1.0), ("copies", 1.0), ("gone", 1.0), ("value", 1.0), (None, 5.0)]
    new = [("same", None), ("same", NAN), ("same", 1.0), ("copies", 1.0), ("fresh", 1.0), ("fresh", 1.0), ("value", 2.0)]
    out = run_dir(spark, "deliveries-test")
    got = compare_deliveries(spark, {"vitals": spark.createDataFrame(former, schema)}, {"vitals": spark.createDataFrame(new, schema)}, out).collect()
    assert [tuple(r) for r in got] == [("vitals", 9, 7, 5, 3, 1, 1, 2)]
    written = spark.read.parquet(join_path(out, "vitals.parquet"))
    assert {tuple(r) for r in written.collect()} == {
        ("removed", 2, "copies", 1.0), ("removed", 1, "gone", 1.0), ("removed", 1, "value", 1.0), ("removed", 1, None, 5.0),
        ("added", 2, "fresh", 1.0), ("added", 1, "value", 2.0)}


def test_absent_tables_and_new_columns(spark):
    patients = spark.createDataFrame([("1", "a"), ("2", None)], "patient_id string, sex string")
    wider = spark.createDataFrame([("1", "a", "x"), ("2", None, None)], "patient_id string, sex string, race string")
    former, new = {"patient": patients, "old": patients}, {"patient": wider, "late": patients}
    got = compare_deliveries(spark, former, new, run_dir(spark, "deliveries-test"))
    assert {tuple(r) for r in got.collect()} == {
        ("patient", 2, 2, 1, 1, 0, 0, 1), ("old", 2, 0, 2, 0, 2, 0, 0), ("late", 0, 2, 0, 2, 0, 2, 0)}
