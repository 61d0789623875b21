import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardqc.operators import ranges

RULES = "rule_set string, category string, lower_limit double, upper_limit double"


def rules(spark, rows):
    return spark.createDataFrame(rows, RULES)


def test_long_masking_counts_and_case_sensitivity(spark):
    r = ranges.rule_limits(rules(spark, [("vitals", "spo2", 50.0, 100.0)]), "vitals")
    df = spark.createDataFrame(
        [("spo2", 49.0), ("spo2", 50.0), ("spo2", 100.0), ("spo2", 101.0), ("spo2", float("nan")), ("SPO2", 5.0)],
        "c string, v double",
    )
    masked = ranges.mask_outliers_long(df, r, "c", "v").collect()
    assert [x.v for x in masked] == [None, 50.0, 100.0, None, None, 5.0]
    tot = ranges.outlier_totals_long(df, r, "c", "v").first()
    assert (tot.total_rows, tot.outlier_count) == (6, 2)
    assert tot.outlier_ratio == pytest.approx(2 / 6)


def test_repeated_rules_reduce_to_tightest_range_and_null_limits_open_a_side(spark):
    r = ranges.rule_limits(
        rules(spark, [("vitals", "spo2", 50.0, 100.0), ("vitals", "spo2", 60.0, None), ("vitals", "x", None, 10.0),
                      ("vitals", "y", float("nan"), None)]),
        "vitals",
    )
    assert r.by_key == {"spo2": (60.0, 100.0), "x": (None, 10.0), "y": (None, None)}
    df = spark.createDataFrame([("spo2", 55.0), ("x", -1e9), ("x", 11.0), ("y", 1e12)], "c string, v double")
    assert [x.v for x in ranges.mask_outliers_long(df, r, "c", "v").collect()] == [None, -1e9, None, 1e12]


def test_empty_table_has_null_ratio(spark):
    r = ranges.rule_limits(rules(spark, [("vitals", "spo2", 50.0, 100.0)]), "vitals")
    df = spark.createDataFrame([], "c string, v double")
    tot = ranges.outlier_totals_long(df, r, "c", "v").first()
    assert (tot.total_rows, tot.outlier_count, tot.outlier_ratio) == (0, 0, None)


def test_summary_keeps_categories_whose_outliers_are_zero(spark):
    r = ranges.rule_limits(rules(spark, [("vitals", "spo2", 50.0, 100.0)]), "vitals")
    df = spark.createDataFrame([("spo2", 0.0), ("spo2", 0.0), ("spo2", 95.0), ("spo2", 97.0)], "c string, v double")
    rows = ranges.outlier_summary_long(df, r, "c", "v").collect()
    assert [(x.category, x.outlier_count, x.outlier_pct) for x in rows] == [("spo2", 2, 50.0)]


def test_wide_masking_counts_cells_and_skips_absent_columns(spark):
    r = ranges.rule_limits(
        rules(spark, [("rs", "fio2_set", 0.21, 1.0), ("rs", "peep_set", 0.0, 30.0), ("rs", "absent", 0.0, 1.0)]), "rs"
    )
    df = spark.createDataFrame([(21.0, 31.0, 5.0)], "fio2_set double, peep_set double, other double")
    assert ranges.mask_outliers_wide(df, r).first().asDict() == {"fio2_set": None, "peep_set": None, "other": 5.0}
    tot = ranges.outlier_totals_wide(df, r).first()
    assert (tot.total_rows, tot.outlier_cells, tot.outlier_ratio) == (1, 2, 2.0)
    cells = ranges.outlier_details_wide(df, r, ["other"]).orderBy("attribute").collect()
    assert [(c.attribute, c.value) for c in cells] == [("fio2_set", 21.0), ("peep_set", 31.0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "A", None]),
                          st.one_of(st.none(), st.floats(-200, 200), st.just(float("nan")))), max_size=30))
def test_masking_laws(spark, rows):
    r = ranges.rule_limits(rules(spark, [("s", "a", 0.0, 100.0), ("s", "b", None, 10.0)]), "s")
    df = spark.createDataFrame(rows, "c string, v double")
    once = ranges.mask_outliers_long(df, r, "c", "v")
    twice = ranges.mask_outliers_long(once, r, "c", "v")
    assert once.count() == len(rows)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    before = sum(1 for _, v in rows if v is None or math.isnan(v))
    after = once.where(F.col("v").isNull()).count()
    outliers = ranges.outlier_totals_long(df, r, "c", "v").first().outlier_count
    assert after - before == outliers
