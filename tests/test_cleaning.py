"""The cleaned data set: expected counts, written values, and cleaning twice."""

import datetime as dt
import math
import os


import frames
from wardqc import contracts as K
from wardqc.plans import cleaning, jobs
from wardqc.plans.oracle import reference_sql

AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def test_counts_and_values_of_small_tables(spark, tmp_path):
    vitals = [("1", AT, "Heart Rate", "heart_rate", v, "a") for v in (80.0, 80.0, 999.0, 999.0, math.nan, math.nan, None)]
    stays = [("7", age) for age in ("67", "67.0", "unknown", None)]
    labs = [("1", "wbc", v) for v in ("5", "<0.5", "900", "pending", None)]
    tables = {
        "vitals": spark.createDataFrame(vitals, K.VITALS.struct()),
        "hospitalization": spark.createDataFrame(stays, "hospitalization_id string, age_at_admission string"),
        "labs": spark.createDataFrame(labs, "hospitalization_id string, lab_category string, lab_value string"),
        K.RULES_TABLE: spark.createDataFrame(
            [("vitals", "heart_rate", 0.0, 300.0), ("labs", "wbc", None, 500.0)], "rule_set string, category string, lower_limit double, upper_limit double"),
    }
    found = {r.table_name: tuple(r)[1:] for r in cleaning.clean_dataset(spark, tables, str(tmp_path)).collect()}
    assert found == {"vitals": (7, 3, 4, 0, 1), "hospitalization": (4, 0, 4, 1, 0), "labs": (5, 0, 5, 0, 1)}
    written = spark.read.parquet(str(tmp_path / "vitals.parquet"))
    assert sorted((r.vital_value or 0) for r in written.collect()) == [0, 0, 0, 80]
    labs = spark.read.parquet(str(tmp_path / "labs.parquet"))
    assert {r.lab_value: r.lab_value_numeric for r in labs.collect()} == {"5": 5.0, "<0.5": 0.5, "900": None, "pending": None, None: None}
    # Started again with the same folder, the finished tables are not written anew.
    before = sorted(os.listdir(tmp_path / "vitals.parquet"))
    assert {r.table_name: tuple(r)[1:] for r in cleaning.clean_dataset(spark, tables, str(tmp_path)).collect()} == found
    assert sorted(os.listdir(tmp_path / "vitals.parquet")) == before


def test_cleaning_the_cleaned_tables_changes_no_value(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    first = jobs.clean_dataset(spark, source, str(tmp_path / "once")).toPandas().set_index("table_name")
    repeats = frames.duck(source).execute(reference_sql()["duplicate_counts_all"]).df().set_index("table_name")
    assert {t: (r["rows"], r["duplicate_rows"]) for t, r in repeats.iterrows()} == {
        t: (first.rows_read[t], first.repeats_removed[t]) for t in repeats.index}
    assert first.outliers_nulled["vitals"] > 0 and first.values_unconverted["hospitalization"] > 0
    tables = {n: spark.read.parquet(str(tmp_path / "once" / f"{n}.parquet")) for n in K.CONTRACTS}
    again = cleaning.clean_dataset(spark, {**tables, K.RULES_TABLE: jobs.read(spark, source, K.RULES_TABLE)}, str(tmp_path / "twice")).toPandas()
    assert (again.values_unconverted == 0).all() and (again.outliers_nulled == 0).all()
    assert list(again.set_index("table_name").rows_read[first.index]) == list(first.rows_written)
